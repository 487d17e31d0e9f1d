SELECT * FROM c_withdrawal
