SELECT EVENT_DATE AS day, count(DISTINCT USER_ID) AS active_users FROM activity
WHERE EVENT_NAME IN ('deposit', 'withdrawal') AND EVENT_DATE IS NOT NULL GROUP BY EVENT_DATE
