SELECT time_bucket(INTERVAL 10 MINUTE, EVENT_TIMESTAMP) AS window_start, LOGIN_TYPE AS login_type,
       count(*) AS n_logins
FROM c_event WHERE EVENT_TIMESTAMP IS NOT NULL
GROUP BY time_bucket(INTERVAL 10 MINUTE, EVENT_TIMESTAMP), LOGIN_TYPE
