SELECT CAST(EVENT_TIMESTAMP AS DATE) AS day, CURRENCY AS currency, count(*) AS n_deposits,
       CAST(sum(AMOUNT) AS DECIMAL(38, 8)) AS total_amount
FROM c_deposit GROUP BY CAST(EVENT_TIMESTAMP AS DATE), CURRENCY
