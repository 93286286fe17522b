SELECT
    if(isodow(transaction_date) >= 6, 'Weekend', 'Weekday') AS day_type,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    avg(amount)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_amount,
    count(*) FILTER (status = 'Success') AS success_count,
    count(*) FILTER (status IN ('Fail', 'Failed')) AS fail_count,
    (100 * success_count / txn_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS success_rate_pct,
    (100 * fail_count / txn_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS fail_rate_pct
FROM silver_transactions
WHERE year(transaction_date) IN (2024, 2025) AND status <> ''
GROUP BY day_type
