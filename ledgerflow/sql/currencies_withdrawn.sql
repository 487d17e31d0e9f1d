SELECT DISTINCT CURRENCY_NAME AS currency_name FROM activity
WHERE EVENT_NAME = 'withdrawal' AND EVENT_DATE = DATE '2024-03-15'
