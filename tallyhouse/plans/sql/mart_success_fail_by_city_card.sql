SELECT
    city AS city_name,
    card_type AS card_provider,
    count(*) AS total_txns,
    count(*) FILTER (status = 'Success') AS success_count,
    count(*) FILTER (status IN ('Fail', 'Failed')) AS fail_count,
    count(*) FILTER (status IN ('Pending', 'Processing')) AS in_progress_count,
    (100 * success_count / total_txns)::DECIMAL(18, 10)::DECIMAL(5, 2) AS success_rate_pct,
    (100 * fail_count / total_txns)::DECIMAL(18, 10)::DECIMAL(5, 2) AS fail_rate_pct,
    avg(amount)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_amount,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM silver_transactions
WHERE city <> '' AND card_type <> '' AND status <> ''
GROUP BY city, card_type
ORDER BY total_txns DESC
