SELECT book, time_bucket(INTERVAL 10 MINUTE, poll_ts) AS batch_start, count(*) AS n_records,
       min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
FROM records GROUP BY book, time_bucket(INTERVAL 10 MINUTE, poll_ts)
