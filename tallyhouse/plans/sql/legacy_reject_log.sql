SELECT
    source_system,
    status,
    time AS time_raw,
    card_type,
    city,
    amount_float AS amount_parsed,
    _source_file,
    CASE
        WHEN time <> '' AND happened_at IS NULL THEN 'invalid_time'
        WHEN amount_text IS NOT NULL AND amount_float IS NULL THEN 'non_numeric_amount'
        WHEN isnan(amount_float) OR amount_float > 5000000 THEN 'amount_out_of_range'
    END AS reject_reason
FROM typed_bronze
WHERE source_system IN ('trx_99', 'trx_small') AND reject_reason IS NOT NULL
