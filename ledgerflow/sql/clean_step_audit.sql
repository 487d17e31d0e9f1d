WITH counts AS (
  SELECT 'USERS' AS t, (SELECT count(*) FROM p_users) AS n_stage,
         (SELECT count(*) FROM c_users) AS n_dedup, NULL::BIGINT AS n_filter,
         (SELECT count(*) FROM c_users) AS n_final
  UNION ALL SELECT 'DEPOSIT', (SELECT count(*) FROM p_deposit), (SELECT count(*) FROM d_deposit),
         NULL, (SELECT count(*) FROM c_deposit)
  UNION ALL SELECT 'WITHDRAWAL', (SELECT count(*) FROM p_withdrawal),
         (SELECT count(*) FROM d_withdrawal), NULL, (SELECT count(*) FROM c_withdrawal)
  UNION ALL SELECT 'EVENT', (SELECT count(*) FROM p_event), (SELECT count(*) FROM d_event),
         NULL, (SELECT count(*) FROM c_event)),
steps(t, step_no, step, pick) AS (VALUES
  ('USERS', 1, 'stage', 'stage'), ('USERS', 2, 'dedup', 'dedup'), ('USERS', 3, 'final', 'final'),
  ('DEPOSIT', 1, 'stage', 'stage'), ('DEPOSIT', 2, 'dedup', 'dedup'),
  ('DEPOSIT', 3, 'fill_na', 'dedup'), ('DEPOSIT', 4, 'drop_negatives', 'final'),
  ('DEPOSIT', 5, 'event_name', 'final'), ('DEPOSIT', 6, 'final', 'final'),
  ('WITHDRAWAL', 1, 'stage', 'stage'), ('WITHDRAWAL', 2, 'dedup', 'dedup'),
  ('WITHDRAWAL', 3, 'fill_na', 'dedup'), ('WITHDRAWAL', 4, 'drop_negatives', 'final'),
  ('WITHDRAWAL', 5, 'event_name', 'final'), ('WITHDRAWAL', 6, 'final', 'final'),
  ('EVENT', 1, 'stage', 'stage'), ('EVENT', 2, 'dedup', 'dedup'),
  ('EVENT', 3, 'login_filter', 'final'), ('EVENT', 4, 'column_rename', 'final'),
  ('EVENT', 5, 'event_name', 'final'), ('EVENT', 6, 'final', 'final'))
SELECT s.t AS table_name, CAST(s.step_no AS INTEGER) AS step_no, s.step, 'ok' AS status,
       NULL::VARCHAR AS message,
       CASE s.pick WHEN 'stage' THEN c.n_stage WHEN 'dedup' THEN c.n_dedup ELSE c.n_final END
         AS row_count
FROM steps s JOIN counts c ON c.t = s.t
