SELECT orderbook_timestamp, book, bid, ask, spread FROM records WHERE bid >= ask
