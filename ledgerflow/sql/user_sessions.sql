WITH timed AS (
  SELECT USER_ID AS user_id, EVENT_TIMESTAMP AS ts, EVENT_NAME,
         lag(EVENT_TIMESTAMP) OVER (PARTITION BY USER_ID ORDER BY EVENT_TIMESTAMP) AS before
  FROM activity WHERE USER_ID IS NOT NULL AND EVENT_TIMESTAMP IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR ts - before > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY ts, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session
  FROM timed)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (EVENT_NAME = 'login') AS n_logins, count(*) FILTER (EVENT_NAME = 'deposit') AS n_deposits,
       count(*) FILTER (EVENT_NAME = 'withdrawal') AS n_withdrawals
FROM numbered GROUP BY user_id, session
