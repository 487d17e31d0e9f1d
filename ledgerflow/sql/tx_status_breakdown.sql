SELECT EVENT_NAME AS event_name, CURRENCY_NAME AS currency_name, TX_STATUS AS tx_status,
       count(*) AS n_rows, CAST(sum(AMOUNT) AS DECIMAL(38, 8)) AS total_amount,
       count(DISTINCT USER_ID) AS n_users
FROM activity WHERE EVENT_NAME IN ('deposit', 'withdrawal')
GROUP BY EVENT_NAME, CURRENCY_NAME, TX_STATUS
