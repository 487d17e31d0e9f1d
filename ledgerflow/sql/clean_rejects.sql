WITH u AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_line) AS rn FROM p_users),
d AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_line) AS rn FROM p_deposit),
w AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_line) AS rn FROM p_withdrawal),
e AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_line) AS rn FROM p_event)
SELECT 'users' AS source, src_line, user_id AS id, 'duplicate_id' AS reason FROM u WHERE rn > 1
UNION ALL
SELECT 'deposit', src_line, CAST(id AS VARCHAR),
       CASE WHEN rn > 1 THEN 'duplicate_id' WHEN coalesce(amount, 0) < 0 THEN 'negative_amount'
            ELSE 'missing_field' END
FROM d
WHERE rn > 1 OR NOT (coalesce(amount, 0) >= 0 AND id IS NOT NULL AND event_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND currency IS NOT NULL AND tx_status IS NOT NULL)
UNION ALL
SELECT 'withdrawal', src_line, CAST(id AS VARCHAR),
       CASE WHEN rn > 1 THEN 'duplicate_id' WHEN coalesce(amount, 0) < 0 THEN 'negative_amount'
            ELSE 'missing_field' END
FROM w
WHERE rn > 1 OR NOT (coalesce(amount, 0) >= 0 AND id IS NOT NULL AND event_timestamp IS NOT NULL
      AND user_id IS NOT NULL AND interface IS NOT NULL AND currency IS NOT NULL
      AND tx_status IS NOT NULL)
UNION ALL
SELECT 'event', src_line, CAST(id AS VARCHAR),
       CASE WHEN rn > 1 THEN 'duplicate_id' ELSE 'not_login' END
FROM e
WHERE rn > 1 OR event_name IS NULL OR event_name NOT IN ('login', '2falogin', 'login_api')
