WITH w AS (
  SELECT DISTINCT USER_ID, CAST(date_trunc('week', EVENT_TIMESTAMP) AS DATE) AS week
  FROM activity WHERE USER_ID IS NOT NULL AND EVENT_TIMESTAMP IS NOT NULL),
c AS (SELECT USER_ID, min(week) AS cohort_week FROM w GROUP BY USER_ID),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, w.week) // 7 AS INTEGER) AS week_offset,
       s.cohort_size, count(*) AS n_users
FROM w JOIN c ON c.USER_ID = w.USER_ID JOIN s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, week_offset, s.cohort_size
