WITH legacy AS (
    SELECT city, count(*) AS n, fsum(amount::DOUBLE) FILTER (isfinite(amount)) AS amount
    FROM legacy_silver_10k
    GROUP BY city
),
unified AS (
    SELECT city, count(*) AS n, sum(amount) AS amount FROM silver_transactions GROUP BY city
)
SELECT
    coalesce(l.city, u.city) AS city,
    coalesce(l.n, 0) AS legacy_rows,
    coalesce(l.amount, 0) AS legacy_amount,
    coalesce(u.n, 0) AS unified_rows,
    coalesce(u.amount, 0)::DECIMAL(28, 2) AS unified_amount,
    (100 * legacy_rows / u.n)::DECIMAL(28, 9)::DECIMAL(18, 2) AS coverage_pct
FROM legacy l
FULL JOIN unified u ON l.city IS NOT DISTINCT FROM u.city
