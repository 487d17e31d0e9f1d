WITH r AS (
  SELECT book, poll_ts, lag(poll_ts) OVER (PARTITION BY book ORDER BY poll_ts) AS prev_ts
  FROM records)
SELECT book, prev_ts AS gap_start, poll_ts AS gap_end,
       (epoch_us(poll_ts) - epoch_us(prev_ts)) / 1000000.0 AS gap_s
FROM r WHERE prev_ts IS NOT NULL AND (epoch_us(poll_ts) - epoch_us(prev_ts)) / 1000000.0 > 5
