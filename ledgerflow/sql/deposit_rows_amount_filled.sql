SELECT src_line, id, event_timestamp, user_id, CAST(coalesce(amount, 0) AS DECIMAL(28, 8)) AS amount, currency, tx_status FROM p_deposit
