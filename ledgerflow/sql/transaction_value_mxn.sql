WITH prices AS (
  SELECT book, poll_ts, (bid + ask) / 2 AS price FROM poll_facts
  WHERE http_status = 200 AND body_ok AND n_bids > 0 AND n_asks > 0 AND bid IS NOT NULL AND ask IS NOT NULL AND ask <> 0),
transfers AS (
  SELECT EVENT_NAME, ID, EVENT_TIMESTAMP, CURRENCY, AMOUNT, CURRENCY || '_mxn' AS book FROM c_deposit
  UNION ALL
  SELECT EVENT_NAME, ID, EVENT_TIMESTAMP, CURRENCY, AMOUNT, CURRENCY || '_mxn' FROM c_withdrawal)
SELECT EVENT_NAME AS event_name, ID AS id, EVENT_TIMESTAMP AS event_timestamp, CURRENCY AS currency, AMOUNT AS amount,
       CASE WHEN CURRENCY <> 'mxn' THEN poll_ts END AS price_ts,
       CASE WHEN CURRENCY = 'mxn' THEN 1.0::DOUBLE ELSE price END AS price_mxn,
       CAST(AMOUNT AS DOUBLE) * CASE WHEN CURRENCY = 'mxn' THEN 1.0::DOUBLE ELSE price END AS value_mxn
FROM transfers t ASOF LEFT JOIN prices p ON t.book = p.book AND t.EVENT_TIMESTAMP >= p.poll_ts
