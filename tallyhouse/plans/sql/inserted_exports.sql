-- The transactions of the exports that silver lacks.
SELECT * FROM silver_of_exports ANTI JOIN silver_transactions USING (transaction_key)
