WITH candidates AS (
    SELECT
        source_system,
        unnest(['field', 'discount', 'balance_before']) AS column_name,
        unnest([field, discount, balance_before])::DOUBLE AS value,
        abs(amount)::DOUBLE AS size
    FROM judged_bronze
    WHERE reject_reason IS NULL AND amount <> 0
),
logs AS (
    SELECT *, ln(if(value > 0, value, NULL)) AS y, ln(size) AS x
    FROM candidates
    WHERE value IS NOT NULL
)
SELECT
    source_system,
    column_name,
    count(*) AS row_count,
    (100 * count(y) / row_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS positive_pct,
    100 * exp(avg(y - x)) AS typical_pct_of_amount,
    nullif(corr(x, y), 'nan') AS correlation,
    coalesce(positive_pct > 50 AND typical_pct_of_amount < 10 AND correlation > 0.5, false)
        AS looks_like_fee
FROM logs
GROUP BY source_system, column_name
