SELECT u.USER_ID AS user_id FROM users_dim u
WHERE NOT EXISTS (SELECT 1 FROM activity a WHERE a.EVENT_NAME = 'deposit' AND a.USER_ID = u.USER_ID)
