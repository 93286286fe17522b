-- The counts that the sketches estimate.
SELECT
    coalesce(source_system, 'all') AS source_system,
    coalesce(month, 'all') AS load_month,
    count(*) AS row_count,
    count(DISTINCT id) AS ids,
    count(DISTINCT transaction_key) AS keys
FROM (
    SELECT *, strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS month
    FROM judged_bronze
    WHERE reject_reason IS NULL
)
GROUP BY ROLLUP (source_system, month)
