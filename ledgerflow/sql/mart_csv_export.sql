SELECT 'EVENT_NAME_DIM' AS table_name, count(DISTINCT EVENT_NAME) AS row_count,
       'ID,EVENT_NAME' AS header FROM activity
UNION ALL SELECT 'LOGIN_TYPE_DIM', count(DISTINCT LOGIN_TYPE), 'ID,LOGIN_TYPE' FROM activity
UNION ALL SELECT 'CURRENCY_DIM', count(DISTINCT CURRENCY_NAME), 'ID,CURRENCY_NAME' FROM activity
UNION ALL SELECT 'INTERFACE_DIM', count(DISTINCT INTERFACE), 'ID,INTERFACE' FROM activity
UNION ALL SELECT 'TX_STATUS_DIM', count(DISTINCT TX_STATUS), 'ID,TX_STATUS' FROM activity
UNION ALL SELECT 'USERS_DIM', count(*), 'USER_ID' FROM users_dim
UNION ALL SELECT 'USER_ACTIVITIES_FACT', count(*),
  'EVENT_TIMESTAMP,USER_ID,AMOUNT,EVENT_NAME_ID,CURRENCY_ID,TX_STATUS_ID,INTERFACE_ID,LOGIN_TYPE_ID,EVENT_DATE'
  FROM activity
