SELECT 'deposit' AS source, (SELECT count(*) FROM deposit_rows) AS raw_rows,
       (SELECT count(*) FROM c_deposit) AS clean_rows,
       (SELECT count(*) FROM activity WHERE EVENT_NAME = 'deposit') AS fact_rows,
       CAST(0 AS BIGINT) AS unresolved
UNION ALL
SELECT 'withdrawal', (SELECT count(*) FROM withdrawal_rows), (SELECT count(*) FROM c_withdrawal),
       (SELECT count(*) FROM activity WHERE EVENT_NAME = 'withdrawal'), 0
UNION ALL
SELECT 'login', (SELECT count(*) FROM event_rows), (SELECT count(*) FROM c_event),
       (SELECT count(*) FROM activity WHERE EVENT_NAME = 'login'), 0
