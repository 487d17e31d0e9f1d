SELECT a.USER_ID AS user_id,
       count(*) FILTER (WHERE EVENT_NAME = 'deposit') AS n_deposits,
       count(*) FILTER (WHERE EVENT_NAME = 'withdrawal') AS n_withdrawals,
       count(*) FILTER (WHERE EVENT_NAME = 'login') AS n_logins
FROM activity a
WHERE a.USER_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users_dim u WHERE u.USER_ID = a.USER_ID)
GROUP BY a.USER_ID
