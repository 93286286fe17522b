WITH counts AS (
    SELECT
        (SELECT count(*) FROM silver_transactions) AS silver_rows,
        count(*) AS fact_rows,
        count(*) - (SELECT count(*) FROM silver_transactions) AS row_difference,
        count(DISTINCT transaction_key) FILTER (holders > 1) AS duplicate_keys,
        count(*) - count(date_sk) AS orphans_date_sk,
        count(*) - count(time_id) AS orphans_time_id,
        count(*) - count(card_id) AS orphans_card_id,
        count(*) - count(location_id) AS orphans_location_id,
        count(*) - count(status_id) AS orphans_status_id,
        (SELECT count(*) FROM dim_date) AS rows_dim_date,
        (SELECT count(*) FROM dim_time) AS rows_dim_time,
        (SELECT count(*) FROM dim_upsert WHERE dimension = 'card') AS rows_dim_card,
        (SELECT count(*) FROM dim_upsert WHERE dimension = 'location') AS rows_dim_location,
        (SELECT count(*) FROM dim_upsert WHERE dimension = 'status') AS rows_dim_status
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_key) AS holders FROM gold_star)
)
SELECT
    check_name,
    observed,
    CASE
        WHEN observed <> 0 AND check_name IN ('row_difference', 'duplicate_keys') THEN 'fail'
        WHEN observed <> 0 AND check_name LIKE 'orphans%' THEN 'warn'
        ELSE 'ok'
    END AS verdict
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE observed)
