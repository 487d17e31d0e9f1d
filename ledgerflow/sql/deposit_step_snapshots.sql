SELECT 1 AS step_no, 'C_DEPOSIT_DEDUP' AS table_name, count(*) AS row_count FROM d_deposit
UNION ALL SELECT 2, 'C_DEPOSIT_FILLNA', count(*) FROM d_deposit
UNION ALL SELECT 3, 'C_DEPOSIT_FILTER_AMOUNT', count(*) FROM c_deposit
UNION ALL SELECT 4, 'C_DEPOSIT_EVENT_NAME', count(*) FROM c_deposit
UNION ALL SELECT 5, 'C_DEPOSIT_FINAL', count(*) FROM c_deposit
