WITH cities AS (
    SELECT
        city,
        count(*) AS txn_count,
        count(*) FILTER (status = 'Fail') AS fail_count,
        fail_count / txn_count AS raw_rate,
        sum(fail_count) OVER () / sum(txn_count) OVER () AS overall,
        overall * (1 - overall) / txn_count AS noise
    FROM silver_transactions
    WHERE status IN ('Success', 'Fail')
    GROUP BY city
),
spread AS (
    SELECT greatest(
        (sum(pow(raw_rate - overall, 2) / noise) - count(*) + 1)
            / (sum(1 / noise) - sum(pow(noise, -2)) / sum(1 / noise)),
        0
    ) AS variance
    FROM cities
    WHERE noise > 0
    HAVING count(*) > 1
),
estimates AS (
    SELECT
        *,
        coalesce(1 - noise / (variance + noise), 0) AS trust,
        overall + trust * (raw_rate - overall) AS likely_rate,
        greatest(likely_rate - 1.96 * sqrt(trust * noise), 0) AS rate_low,
        least(likely_rate + 1.96 * sqrt(trust * noise), 1) AS rate_high
    FROM (SELECT *, (SELECT variance FROM spread) AS variance FROM cities)
)
SELECT
    * EXCLUDE (overall, noise, variance, trust),
    CASE WHEN rate_low > overall THEN 'high' WHEN rate_high < overall THEN 'low' ELSE 'usual' END
        AS finding
FROM estimates
