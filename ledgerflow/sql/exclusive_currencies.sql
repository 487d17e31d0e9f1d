WITH s AS (
  SELECT DISTINCT CURRENCY AS v, 'deposit' AS source FROM c_deposit WHERE CURRENCY IS NOT NULL
  UNION ALL
  SELECT DISTINCT CURRENCY, 'withdrawal' FROM c_withdrawal WHERE CURRENCY IS NOT NULL)
SELECT v AS currency, min(source) AS source FROM s GROUP BY v HAVING count(*) = 1
