SELECT src_line, id, event_timestamp, user_id, amount, currency, tx_status,
       (SELECT event_name FROM load_rules WHERE trim(file_name) = 'deposit.csv'
        ORDER BY rule_id LIMIT 1) AS event_name
FROM p_deposit
