SELECT book, CAST(poll_ts AS DATE) AS day, count(*) AS n_records, min(spread) AS min_spread,
       max(spread) AS max_spread, avg(spread) AS avg_spread, avg(bid) AS avg_bid,
       avg(ask) AS avg_ask
FROM records GROUP BY book, CAST(poll_ts AS DATE)
