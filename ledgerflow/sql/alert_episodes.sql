WITH r AS (
  SELECT book, poll_ts, spread,
         lag(poll_ts) OVER (PARTITION BY book ORDER BY poll_ts) AS prev_ts,
         lag(spread) OVER (PARTITION BY book ORDER BY poll_ts) AS prev_spread
  FROM records),
a AS (SELECT r.*, l.threshold_pct AS threshold FROM r JOIN alert_levels l ON r.spread > l.threshold_pct),
s AS (
  SELECT *, CASE WHEN prev_spread > threshold
                  AND (epoch_us(poll_ts) - epoch_us(prev_ts)) / 1000000.0 <= 5 THEN 0 ELSE 1 END AS st
  FROM a),
e AS (SELECT *, sum(st) OVER (PARTITION BY book, threshold ORDER BY poll_ts
                              ROWS UNBOUNDED PRECEDING) AS eid FROM s)
SELECT book, threshold, min(poll_ts) AS episode_start, max(poll_ts) AS episode_end,
       count(*) AS n_records, max(spread) AS max_spread
FROM e GROUP BY book, threshold, eid
