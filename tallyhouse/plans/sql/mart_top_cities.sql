SELECT * FROM ranked_cities(silver_transactions)
