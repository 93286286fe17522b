SELECT * FROM with_time_keys(silver_transactions)
