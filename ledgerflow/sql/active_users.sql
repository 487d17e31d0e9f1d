SELECT count(DISTINCT USER_ID) AS active_users FROM activity
WHERE EVENT_NAME IN ('deposit', 'withdrawal') AND EVENT_DATE = DATE '2024-03-15'
