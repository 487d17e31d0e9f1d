WITH all_json AS (
  SELECT book, timezone('UTC', poll_ts) AS poll_ts, timezone('UTC', landed_at) AS landed_at,
    http_status,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.payload.bids') END AS bids_j,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.payload.asks') END AS asks_j
  FROM book_polls),
quotes AS (
  SELECT book, poll_ts, landed_at, http_status,
    CASE WHEN json_type(bids_j) = 'ARRAY' AND json_type(asks_j) = 'ARRAY'
         THEN TRY_CAST(json_extract_string(bids_j, '$[0].price') AS DOUBLE) END AS bid,
    CASE WHEN json_type(bids_j) = 'ARRAY' AND json_type(asks_j) = 'ARRAY'
         THEN TRY_CAST(json_extract_string(asks_j, '$[0].price') AS DOUBLE) END AS ask
  FROM all_json)
SELECT book, poll_ts, landed_at, http_status, bid, ask,
       CASE WHEN ask <> 0 THEN (ask - bid) * 100.0 / ask END AS spread
FROM quotes
