SELECT r.book, l.threshold_pct AS threshold, CAST(substr(r.orderbook_timestamp, 1, 10) AS DATE) AS day,
       count(*) AS n_alerts
FROM records r JOIN alert_levels l ON r.spread > l.threshold_pct
GROUP BY r.book, l.threshold_pct, CAST(substr(r.orderbook_timestamp, 1, 10) AS DATE)
