WITH t AS (
  SELECT CURRENCY_NAME, USER_ID, CAST(sum(AMOUNT) AS DECIMAL(38, 8)) AS total_amount
  FROM activity WHERE EVENT_NAME = 'deposit' GROUP BY CURRENCY_NAME, USER_ID),
r AS (
  SELECT *, row_number() OVER (PARTITION BY CURRENCY_NAME
                               ORDER BY total_amount DESC, USER_ID ASC) AS rk FROM t)
SELECT CURRENCY_NAME AS currency_name, CAST(rk AS INTEGER) AS rank, USER_ID AS user_id,
       total_amount
FROM r WHERE rk <= 10
