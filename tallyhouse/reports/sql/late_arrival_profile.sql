SELECT
    source_system,
    (make_timestamp(epoch_us(ingested_at))::DATE - transaction_date)::INT AS lag_days,
    count(*) AS row_count,
    (
        100 * sum(row_count) OVER (PARTITION BY source_system ORDER BY lag_days)
        / sum(row_count) OVER (PARTITION BY source_system)
    )::DECIMAL(18, 10)::DECIMAL(5, 2) AS cumulative_pct
FROM judged_bronze
WHERE reject_reason IS NULL AND transaction_date IS NOT NULL
GROUP BY source_system, lag_days
