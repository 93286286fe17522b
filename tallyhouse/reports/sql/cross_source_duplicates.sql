SELECT
    id, status, card_type, city, transaction_date, hour, minute, amount,
    string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS sources,
    count(*) AS row_count,
    (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM silver_transactions
WHERE transaction_date IS NOT NULL
GROUP BY id, status, card_type, city, transaction_date, hour, minute, amount
HAVING count(DISTINCT source_system) > 1
