WITH l AS (
  SELECT USER_ID, EVENT_TIMESTAMP, EVENT_DATE FROM activity
  WHERE EVENT_NAME = 'login' AND EVENT_DATE <= DATE '2024-03-30')
SELECT u.USER_ID AS user_id,
       (SELECT max(l.EVENT_TIMESTAMP) FROM l WHERE l.USER_ID = u.USER_ID) AS last_login
FROM users_dim u
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.USER_ID = u.USER_ID
                  AND l.EVENT_DATE >= DATE '2024-03-30' - 13)
