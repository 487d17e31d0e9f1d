WITH landed AS (
  SELECT 'deposit' AS source, id, src_line, amount, tx_status,
         row(event_timestamp, user_id, amount, currency, tx_status, NULL::VARCHAR) AS cells,
         id IN (SELECT ID FROM c_deposit) AS kept FROM p_deposit WHERE id IS NOT NULL
  UNION ALL
  SELECT 'withdrawal', id, src_line, amount, tx_status,
         row(event_timestamp, user_id, amount, currency, tx_status, interface),
         id IN (SELECT ID FROM c_withdrawal) FROM p_withdrawal WHERE id IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER ids AS n_rows, row_number() OVER (PARTITION BY source, id ORDER BY src_line) AS place
  FROM landed WINDOW ids AS (PARTITION BY source, id))
SELECT f.source, f.id, f.n_rows, f.amount AS first_amount, l.amount AS last_amount,
       f.tx_status AS first_status, l.tx_status AS last_status, f.kept AS first_kept
FROM ranked f JOIN ranked l ON f.source = l.source AND f.id = l.id AND f.place = 1 AND l.place = l.n_rows
WHERE f.cells IS DISTINCT FROM l.cells
