SELECT EVENT_DATE AS day, LOGIN_TYPE AS login_type, count(*) AS n_logins,
       count(DISTINCT USER_ID) AS n_users
FROM activity WHERE EVENT_NAME = 'login' AND EVENT_DATE IS NOT NULL
GROUP BY EVENT_DATE, LOGIN_TYPE
