SELECT EVENT_TIMESTAMP, USER_ID, AMOUNT, CURRENCY_NAME, TX_STATUS, INTERFACE, LOGIN_TYPE, EVENT_NAME, EVENT_DATE FROM activity
