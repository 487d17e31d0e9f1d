SELECT book, time_bucket(INTERVAL 10 MINUTE, poll_ts) AS window_start,
       arg_min((bid + ask) / 2.0, poll_ts) AS open, max((bid + ask) / 2.0) AS high,
       min((bid + ask) / 2.0) AS low, arg_max((bid + ask) / 2.0, poll_ts) AS close,
       count(*) AS n_records
FROM records GROUP BY book, time_bucket(INTERVAL 10 MINUTE, poll_ts)
