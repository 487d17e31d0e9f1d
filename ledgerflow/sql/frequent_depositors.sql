SELECT USER_ID AS user_id, count(*) AS n_events FROM activity
WHERE EVENT_NAME = 'deposit' AND EVENT_DATE <= DATE '2024-03-15'
GROUP BY USER_ID HAVING count(*) > 5 ORDER BY n_events DESC
