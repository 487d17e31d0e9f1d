WITH f AS (
  SELECT USER_ID,
         min(EVENT_TIMESTAMP) FILTER (WHERE EVENT_NAME = 'login') AS first_login,
         min(EVENT_TIMESTAMP) FILTER (WHERE EVENT_NAME = 'deposit') AS first_deposit
  FROM activity WHERE USER_ID IS NOT NULL AND EVENT_TIMESTAMP IS NOT NULL GROUP BY USER_ID)
SELECT USER_ID AS user_id, first_login, first_deposit,
       CAST(epoch_us(first_deposit) - epoch_us(first_login) AS DOUBLE) / 1000000.0 AS lag_s
FROM f WHERE first_login IS NOT NULL AND first_deposit IS NOT NULL
