WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) t(d))
SELECT days.day,
       (SELECT count(DISTINCT a.USER_ID) FROM activity a
        WHERE a.EVENT_NAME IN ('deposit', 'withdrawal')
          AND a.EVENT_DATE BETWEEN days.day - 6 AND days.day) AS active_users_7d
FROM days
