SELECT src_line, id, event_timestamp, user_id, amount, currency, tx_status FROM p_deposit
WHERE amount >= 0 AND src_line IS NOT NULL AND id IS NOT NULL AND event_timestamp IS NOT NULL
  AND user_id IS NOT NULL AND currency IS NOT NULL AND tx_status IS NOT NULL
