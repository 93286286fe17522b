-- What one build over all files gives.
WITH landed AS (
    SELECT source_system, _source_file, count(*) AS n, count(reject_reason) AS rejected
    FROM judged(typed_whole_files)
    GROUP BY ALL
),
kept AS (
    SELECT source_system, _source_file, count(*) AS winners, sum(amount) AS amount
    FROM silver_of_whole_files
    GROUP BY ALL
)
SELECT
    source_system,
    _source_file AS file_name,
    n AS bronze_rows,
    rejected AS quarantine_rows,
    n - rejected - coalesce(winners, 0) AS copy_rows,
    coalesce(winners, 0) AS silver_rows,
    coalesce(winners, 0) AS fact_rows,
    coalesce(amount, 0)::DECIMAL(28, 2) AS fact_amount,
    (SELECT sum(txn_count)::BIGINT FROM mart_coverage(whole_files_with_time_keys)) AS mart_txns
FROM landed
LEFT JOIN kept USING (source_system, _source_file)
