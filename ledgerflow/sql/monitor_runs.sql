WITH ticks AS (SELECT DISTINCT poll_ts FROM first_polls),
gaps AS (
  SELECT poll_ts, coalesce(epoch_us(poll_ts) - epoch_us(lag(poll_ts) OVER (ORDER BY poll_ts)) > 5000000, true) AS opens
  FROM ticks),
numbered AS (SELECT poll_ts, sum(opens::INT) OVER (ORDER BY poll_ts) AS run FROM gaps),
runs AS (SELECT run, min(poll_ts) AS run_start, max(poll_ts) AS run_end, count(*) AS n_ticks FROM numbered GROUP BY run),
polled AS (
  SELECT run, book, count(*) AS n_polls FROM first_polls JOIN numbered USING (poll_ts) GROUP BY ALL),
recorded AS (
  SELECT run, book, (epoch_us(poll_ts) - epoch_us(lag(poll_ts) OVER (PARTITION BY run, book ORDER BY poll_ts))) / 1e6 AS gap
  FROM records JOIN numbered USING (poll_ts)),
kept AS (SELECT run, book, count(*) AS n_records, max(gap) AS longest_gap_s FROM recorded GROUP BY ALL)
SELECT run_start, book, run_end, n_ticks, coalesce(n_polls, 0) AS n_polls, coalesce(n_records, 0) AS n_records, longest_gap_s
FROM runs CROSS JOIN (VALUES ('btc_mxn'), ('usd_mxn')) AS b(book)
LEFT JOIN polled USING (run, book) LEFT JOIN kept USING (run, book)
