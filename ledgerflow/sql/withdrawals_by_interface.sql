SELECT EVENT_DATE AS day, INTERFACE AS interface, CURRENCY_NAME AS currency_name,
       count(*) AS n_withdrawals, CAST(sum(AMOUNT) AS DECIMAL(38, 8)) AS withdrawn
FROM activity WHERE EVENT_NAME = 'withdrawal' GROUP BY EVENT_DATE, INTERFACE, CURRENCY_NAME
