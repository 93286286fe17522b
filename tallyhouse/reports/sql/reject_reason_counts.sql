SELECT
    source_system,
    coalesce(reject_reason, 'accepted') AS outcome,
    count(*) AS row_count,
    (
        100 * row_count / sum(row_count) OVER (PARTITION BY source_system)
    )::DECIMAL(18, 10)::DECIMAL(5, 2) AS share_pct
FROM flag_rejects
GROUP BY source_system, outcome
