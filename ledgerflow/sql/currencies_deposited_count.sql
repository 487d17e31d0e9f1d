SELECT count(DISTINCT CURRENCY_NAME) AS n_currencies FROM activity
WHERE EVENT_NAME = 'deposit' AND EVENT_DATE = DATE '2024-03-15'
