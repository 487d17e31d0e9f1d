SELECT USER_ID AS user_id, CURRENCY_NAME AS currency_name, EVENT_TIMESTAMP AS event_timestamp,
       EVENT_NAME AS event_name, AMOUNT AS amount,
       CAST(sum(CASE WHEN EVENT_NAME = 'deposit' THEN AMOUNT ELSE -AMOUNT END) OVER (
         PARTITION BY USER_ID, CURRENCY_NAME ORDER BY EVENT_TIMESTAMP
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 8)) AS balance
FROM activity WHERE EVENT_NAME IN ('deposit', 'withdrawal')
