WITH tops AS (
  SELECT r.orderbook_timestamp, r.book, r.bid, r.ask, p.bids_j, p.asks_j,
         CAST(json_extract_string(bids_j, '$[0].price') AS DECIMAL(24, 10))
         + CAST(json_extract_string(asks_j, '$[0].price') AS DECIMAL(24, 10)) AS twice_mid
  FROM records r JOIN poll_json p USING (book, poll_ts)),
levels AS (
  SELECT orderbook_timestamp, book, twice_mid, 'bid' AS side, unnest(CAST(bids_j AS JSON[])) AS level FROM tops
  UNION ALL
  SELECT orderbook_timestamp, book, twice_mid, 'ask', unnest(CAST(asks_j AS JSON[])) FROM tops),
inside AS (
  SELECT *, TRY_CAST(json_extract_string(level, '$.amount') AS DOUBLE) AS amount FROM levels
  WHERE TRY_CAST(json_extract_string(level, '$.amount') AS DECIMAL(24, 10)) IS NOT NULL
    AND abs(2 * TRY_CAST(json_extract_string(level, '$.price') AS DECIMAL(24, 10)) - twice_mid) * 100 <= twice_mid)
SELECT t.orderbook_timestamp, t.book, (t.bid + t.ask) / 2 AS mid,
       coalesce(sum(amount) FILTER (WHERE side = 'bid'), 0) AS bid_volume,
       coalesce(sum(amount) FILTER (WHERE side = 'ask'), 0) AS ask_volume,
       count(*) FILTER (WHERE side = 'bid') AS bid_levels,
       count(*) FILTER (WHERE side = 'ask') AS ask_levels
FROM tops t LEFT JOIN inside i ON i.orderbook_timestamp = t.orderbook_timestamp AND i.book = t.book
GROUP BY ALL
