WITH levels AS (SELECT DISTINCT threshold_pct AS threshold FROM alert_levels),
rows AS (
  SELECT r.book, l.threshold, CAST(r.orderbook_timestamp AS TIMESTAMP) AS ts, r.spread, r.spread > l.threshold AS above
  FROM records r CROSS JOIN levels l),
marked AS (
  SELECT *, count(*) FILTER (NOT above) OVER (PARTITION BY book, threshold ORDER BY ts) AS run,
         min(CASE WHEN NOT above THEN ts END) OVER (PARTITION BY book, threshold ORDER BY ts
                                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
  FROM rows)
SELECT book, threshold, min(ts) AS opened_at, min(closed_at) AS closed_at, count(*) AS n_records, max(spread) AS peak_spread
FROM marked WHERE above GROUP BY book, threshold, run
