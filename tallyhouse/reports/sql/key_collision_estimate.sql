WITH dated AS (SELECT * FROM silver_transactions WHERE transaction_date IS NOT NULL),
lookalikes AS (
    SELECT source_system, sum(n)::BIGINT AS txn_count, sum(n * (n - 1) / 2) AS lookalike_pairs
    FROM (
        SELECT source_system, count(*) AS n
        FROM dated
        GROUP BY source_system, id, status, card_type, city, transaction_date, amount
    )
    GROUP BY source_system
),
times AS (
    SELECT source_system, sum(n * (n - 1)) / nullif(sum(n) * (sum(n) - 1), 0) AS same_time_chance
    FROM (
        SELECT source_system, count(*) AS n FROM dated GROUP BY source_system, hour, minute, second
    )
    GROUP BY source_system
)
SELECT
    *,
    lookalike_pairs * same_time_chance / nullif(1 - same_time_chance, 0) AS expected_false_copies
FROM lookalikes
JOIN times USING (source_system)
