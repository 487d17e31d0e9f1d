SELECT CAST(substr(orderbook_timestamp, 1, 10) AS DATE) AS day, orderbook_timestamp, book, bid,
       ask, spread
FROM records
