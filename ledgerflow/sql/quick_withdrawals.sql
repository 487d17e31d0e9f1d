WITH d AS (
  SELECT USER_ID, CURRENCY_NAME, EVENT_TIMESTAMP AS t, AMOUNT FROM activity
  WHERE EVENT_NAME = 'deposit' AND EVENT_TIMESTAMP IS NOT NULL),
w AS (
  SELECT row_number() OVER () AS wid, USER_ID, CURRENCY_NAME, EVENT_TIMESTAMP, AMOUNT
  FROM activity WHERE EVENT_NAME = 'withdrawal' AND EVENT_TIMESTAMP IS NOT NULL)
SELECT w.USER_ID AS user_id, w.CURRENCY_NAME AS currency_name, w.EVENT_TIMESTAMP AS withdrawal_ts,
       w.AMOUNT AS withdrawal_amount, count(*) AS n_deposits, max(d.t) AS last_deposit_ts,
       CAST(sum(d.AMOUNT) AS DECIMAL(38, 8)) AS deposited
FROM w JOIN d ON d.USER_ID = w.USER_ID AND d.CURRENCY_NAME = w.CURRENCY_NAME
  AND d.t <= w.EVENT_TIMESTAMP AND w.EVENT_TIMESTAMP < d.t + INTERVAL 24 HOUR
GROUP BY w.wid, w.USER_ID, w.CURRENCY_NAME, w.EVENT_TIMESTAMP, w.AMOUNT
