SELECT src_line, id, event_timestamp, user_id, amount, currency, tx_status,
       NULL::VARCHAR AS interface, NULL::VARCHAR AS event_name FROM p_deposit
UNION ALL
SELECT src_line, id, event_timestamp, user_id, amount, currency, tx_status, interface, NULL
FROM p_withdrawal
UNION ALL
SELECT src_line, id, event_timestamp, user_id, NULL, NULL, NULL, NULL, event_name FROM p_event
