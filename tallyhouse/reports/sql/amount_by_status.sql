SELECT status, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM silver_transactions
GROUP BY status
ORDER BY total_amount DESC
