SELECT a.USER_ID AS user_id,
       count(*) FILTER (WHERE EVENT_NAME = 'deposit') AS n_deposits,
       count(*) FILTER (WHERE EVENT_NAME = 'withdrawal') AS n_withdrawals,
       count(*) FILTER (WHERE EVENT_NAME = 'login') AS n_logins,
       min(EVENT_TIMESTAMP) AS first_activity, max(EVENT_TIMESTAMP) AS last_activity,
       bool_or(u.USER_ID IS NOT NULL) AS in_users_dim
FROM activity a LEFT JOIN users_dim u ON u.USER_ID = a.USER_ID
WHERE a.USER_ID IS NOT NULL GROUP BY a.USER_ID
