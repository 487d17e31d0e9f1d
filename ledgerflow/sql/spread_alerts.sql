SELECT r.orderbook_timestamp, r.book, r.bid, r.ask, r.spread, l.threshold_pct AS threshold
FROM records r JOIN alert_levels l ON r.spread > l.threshold_pct
