SELECT USER_ID AS user_id, max(EVENT_TIMESTAMP) AS last_login FROM activity
WHERE EVENT_NAME = 'login' GROUP BY USER_ID ORDER BY last_login DESC NULLS LAST
