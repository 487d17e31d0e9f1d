WITH sides AS (
  SELECT orderbook_timestamp, book, 'buy' AS side, asks_j AS levels, 1 AS sign
  FROM records JOIN poll_json USING (book, poll_ts)
  UNION ALL
  SELECT orderbook_timestamp, book, 'sell', bids_j, -1 FROM records JOIN poll_json USING (book, poll_ts)),
levels AS (
  SELECT orderbook_timestamp, book, side, sign, unnest(CAST(levels AS JSON[])) AS level FROM sides),
numbers AS (
  SELECT orderbook_timestamp, book, side, sign, TRY_CAST(json_extract_string(level, '$.price') AS DOUBLE) AS price,
         TRY_CAST(json_extract_string(level, '$.amount') AS DOUBLE) AS amount
  FROM levels),
walked AS (
  SELECT *, coalesce(sum(price * amount) OVER (
           PARTITION BY orderbook_timestamp, book, side ORDER BY sign * price, amount
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM numbers WHERE price > 0 AND amount > 0),
taken AS (
  SELECT orderbook_timestamp, book, side, sum(least(price * amount, 100000 - before)) AS filled_value,
         sum(least(amount, (100000 - before) / price)) AS filled_amount, min(sign * price) * any_value(sign) AS best_price
  FROM walked WHERE before < 100000 GROUP BY ALL)
SELECT orderbook_timestamp, book, side, coalesce(filled_value, 0) AS filled_value,
       coalesce(filled_amount, 0) AS filled_amount, best_price, filled_value / filled_amount AS avg_price
FROM sides LEFT JOIN taken USING (orderbook_timestamp, book, side)
