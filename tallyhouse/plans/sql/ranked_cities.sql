-- The cities of silver rows, ranked by their transactions and by their failure rate.
WITH cities AS (
    SELECT
        city AS city_name,
        count(*) AS total_txns,
        sum(amount)::DECIMAL(28, 2) AS total_volume,
        avg(amount)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_amount,
        count(*) FILTER (status = 'Success') AS success_count,
        count(*) FILTER (status IN ('Fail', 'Failed')) AS fail_count
    FROM $rows
    WHERE city <> '' AND status <> ''
    GROUP BY city
)
SELECT
    *,
    (100 * fail_count / total_txns)::DECIMAL(18, 10)::DECIMAL(5, 2) AS fail_rate_pct,
    (100 * success_count / total_txns)::DECIMAL(18, 10)::DECIMAL(5, 2) AS success_rate_pct,
    rank() OVER (ORDER BY total_txns DESC)::INT AS rank_by_volume,
    rank() OVER (ORDER BY fail_count / total_txns DESC)::INT AS rank_by_fail_rate
FROM cities
