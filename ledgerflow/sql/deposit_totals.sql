SELECT CURRENCY_NAME AS currency_name, CAST(sum(AMOUNT) AS DECIMAL(38, 8)) AS total_amount
FROM activity WHERE EVENT_NAME = 'deposit' AND EVENT_DATE = DATE '2024-03-15'
GROUP BY CURRENCY_NAME ORDER BY total_amount DESC
