WITH keyed AS (
    SELECT
        *,
        reject_reason IS NULL AS accepted,
        count(*) FILTER (reject_reason IS NULL) OVER (PARTITION BY transaction_key) AS holders
    FROM judged_bronze
)
SELECT
    source_system,
    count(transaction_key) AS input_rows,
    count(*) FILTER (accepted) AS clean_rows,
    count(reject_reason) AS rejected_rows,
    count(DISTINCT id) FILTER (accepted) AS distinct_ids,
    count(DISTINCT transaction_key) FILTER (accepted) AS distinct_keys,
    count(DISTINCT transaction_key) FILTER (accepted AND holders > 1) AS duplicate_keys,
    NOT EXISTS (SELECT * FROM keyed WHERE holders > 1) AS published
FROM (SELECT unnest(['trx_10k', 'trx_99', 'trx_extra_10k', 'trx_small']) AS source_system)
LEFT JOIN keyed USING (source_system)
GROUP BY source_system
