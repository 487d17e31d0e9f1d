WITH s AS (
  SELECT DISTINCT TX_STATUS AS v, 'deposit' AS source FROM c_deposit WHERE TX_STATUS IS NOT NULL
  UNION ALL
  SELECT DISTINCT TX_STATUS, 'withdrawal' FROM c_withdrawal WHERE TX_STATUS IS NOT NULL)
SELECT v AS tx_status, min(source) AS source FROM s GROUP BY v HAVING count(*) = 1
