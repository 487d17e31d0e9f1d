SELECT src_line AS SRC_LINE, id AS ID, event_timestamp AS EVENT_TIMESTAMP, user_id AS USER_ID, amount AS AMOUNT, currency AS CURRENCY, tx_status AS TX_STATUS FROM p_deposit
