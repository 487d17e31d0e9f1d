WITH m AS (
  SELECT f.file_name, f.byte_size, r.table_name
  FROM landed_files f LEFT JOIN first_rules r ON trim(f.file_name) = r.match_name),
landed AS (
  SELECT 'users.csv' AS file_name, count(*) AS n FROM user_rows
  UNION ALL SELECT 'deposit.csv', count(*) FROM deposit_rows
  UNION ALL SELECT 'withdrawal.csv', count(*) FROM withdrawal_rows
  UNION ALL SELECT 'event.csv', count(*) FROM event_rows),
cleaned AS (
  SELECT 'USERS' AS table_name, count(*) AS n FROM c_users
  UNION ALL SELECT 'DEPOSIT', count(*) FROM c_deposit
  UNION ALL SELECT 'WITHDRAWAL', count(*) FROM c_withdrawal
  UNION ALL SELECT 'EVENT', count(*) FROM c_event),
s AS (
  SELECT m.file_name, m.table_name,
         CASE WHEN m.table_name IS NULL THEN 'unmatched'
              WHEN m.byte_size = 0 OR coalesce(l.n, 0) = 0 THEN 'empty'
              ELSE 'cleaned' END AS status
  FROM m LEFT JOIN landed l ON l.file_name = m.file_name)
SELECT s.file_name, s.table_name, s.status,
       CASE WHEN s.status = 'cleaned' THEN c.n END AS clean_rows
FROM s LEFT JOIN cleaned c ON c.table_name = s.table_name
