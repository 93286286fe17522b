SELECT
    amount,
    count(*) AS row_count,
    count(DISTINCT id) AS id_count,
    count(DISTINCT source_system) AS source_count,
    (100 * sum(amount) / sum(sum(amount)) OVER ())::DECIMAL(18, 12)::DECIMAL(5, 2) AS debt_share_pct
FROM silver_transactions
WHERE amount < 0
GROUP BY amount
ORDER BY row_count DESC, amount
LIMIT 20
