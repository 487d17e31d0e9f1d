SELECT EVENT_DATE AS day, CURRENCY_NAME AS currency_name,
       count(*) FILTER (WHERE EVENT_NAME = 'deposit') AS n_deposits,
       CAST(coalesce(sum(AMOUNT) FILTER (WHERE EVENT_NAME = 'deposit'), 0) AS DECIMAL(38, 8))
         AS deposited,
       count(*) FILTER (WHERE EVENT_NAME = 'withdrawal') AS n_withdrawals,
       CAST(coalesce(sum(AMOUNT) FILTER (WHERE EVENT_NAME = 'withdrawal'), 0) AS DECIMAL(38, 8))
         AS withdrawn,
       CAST(deposited - withdrawn AS DECIMAL(38, 8)) AS net
FROM activity WHERE EVENT_NAME IN ('deposit', 'withdrawal') AND EVENT_DATE IS NOT NULL
GROUP BY EVENT_DATE, CURRENCY_NAME
