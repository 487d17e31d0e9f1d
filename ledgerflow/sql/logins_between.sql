SELECT USER_ID AS user_id, count(*) AS logins FROM activity
WHERE EVENT_NAME = 'login' AND EVENT_DATE BETWEEN DATE '2024-03-08' AND DATE '2024-03-14'
GROUP BY USER_ID ORDER BY logins DESC
