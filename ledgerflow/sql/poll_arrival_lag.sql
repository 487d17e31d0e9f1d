WITH pp AS (
  SELECT book, timezone('UTC', poll_ts) AS poll_ts, count(*) AS n,
         (epoch_us(min(landed_at)) - epoch_us(poll_ts)) / 1000000.0 AS lag_s
  FROM book_polls GROUP BY book, poll_ts)
SELECT book, CAST(poll_ts AS DATE) AS day, sum(n) AS n_rows, count(*) AS n_polls,
       sum(n) - count(*) AS n_relanded, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 60) AS n_late
FROM pp GROUP BY book, CAST(poll_ts AS DATE)
