SELECT * FROM c_deposit
