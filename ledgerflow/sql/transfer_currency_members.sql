SELECT currency FROM p_deposit UNION SELECT currency FROM p_withdrawal
