SELECT
    source_system,
    make_timestamp(epoch_us(ingested_at))::DATE AS load_date,
    count(*) AS row_count,
    count(*) FILTER (reject_reason = 'invalid_time') AS invalid_time,
    count(*) FILTER (reject_reason = 'missing_amount') AS missing_amount,
    count(*) FILTER (reject_reason = 'amount_out_of_range') AS amount_out_of_range,
    count(*) FILTER (reject_reason = 'missing_id') AS missing_id,
    (100 * count(reject_reason) / row_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS reject_pct,
    5 * count(reject_reason) > row_count AS alert
FROM judged_bronze
GROUP BY source_system, load_date
