SELECT DISTINCT currency FROM p_deposit
