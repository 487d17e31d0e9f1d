SELECT USER_ID AS user_id, CURRENCY_NAME AS currency_name,
       CAST(coalesce(sum(AMOUNT) FILTER (WHERE EVENT_NAME = 'deposit'), 0) AS DECIMAL(38, 8))
         AS deposited,
       CAST(coalesce(sum(AMOUNT) FILTER (WHERE EVENT_NAME = 'withdrawal'), 0) AS DECIMAL(38, 8))
         AS withdrawn,
       CAST(deposited - withdrawn AS DECIMAL(38, 8)) AS net
FROM activity WHERE EVENT_NAME IN ('deposit', 'withdrawal') GROUP BY USER_ID, CURRENCY_NAME
