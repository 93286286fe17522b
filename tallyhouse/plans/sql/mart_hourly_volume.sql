SELECT
    time_of_day,
    hour,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    avg(amount)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_amount,
    count(*) FILTER (status = 'Success') AS success_count,
    count(*) FILTER (status IN ('Fail', 'Failed')) AS fail_count,
    (100 * success_count / txn_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS success_rate_pct
FROM silver_transactions
JOIN dim_time USING (hour, minute)
WHERE status <> ''
GROUP BY time_of_day, hour
ORDER BY hour
