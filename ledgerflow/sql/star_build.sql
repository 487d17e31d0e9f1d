SELECT 'EVENT_NAME_DIM' AS table_name, count(DISTINCT EVENT_NAME) AS row_count FROM activity
UNION ALL SELECT 'LOGIN_TYPE_DIM', count(DISTINCT LOGIN_TYPE) FROM activity
UNION ALL SELECT 'CURRENCY_DIM', count(DISTINCT CURRENCY_NAME) FROM activity
UNION ALL SELECT 'INTERFACE_DIM', count(DISTINCT INTERFACE) FROM activity
UNION ALL SELECT 'TX_STATUS_DIM', count(DISTINCT TX_STATUS) FROM activity
UNION ALL SELECT 'USERS_DIM', count(*) FROM users_dim
UNION ALL SELECT 'USER_ACTIVITIES_FACT', count(*) FROM activity
