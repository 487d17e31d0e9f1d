SELECT src_line, id, event_timestamp, user_id, amount, currency, tx_status FROM d_deposit
