SELECT book, time_bucket(INTERVAL 1 HOUR, poll_ts) AS hour_start, count(*) AS n_polls,
       count(*) FILTER (WHERE http_status <> 200) AS n_http_error,
       count(*) FILTER (WHERE http_status = 200 AND NOT body_ok) AS n_bad_body,
       count(*) FILTER (WHERE http_status = 200 AND body_ok AND (n_bids = 0 OR n_asks = 0))
         AS n_one_sided,
       count(*) FILTER (WHERE http_status = 200 AND body_ok AND n_bids > 0 AND n_asks > 0
                          AND (bid IS NULL OR ask IS NULL OR ask = 0)) AS n_bad_price,
       count(*) FILTER (WHERE http_status = 200 AND body_ok AND n_bids > 0 AND n_asks > 0
                          AND bid IS NOT NULL AND ask IS NOT NULL AND ask <> 0) AS n_usable
FROM poll_facts GROUP BY book, time_bucket(INTERVAL 1 HOUR, poll_ts)
