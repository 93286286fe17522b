-- Typed rows with their key and the first rule that they break.
SELECT
    source_system,
    id,
    status_label AS status,
    card_label AS card_type,
    city_label AS city,
    happened_at::DATE AS transaction_date,
    hour(happened_at)::INT AS hour,
    minute(happened_at)::INT AS minute,
    second(happened_at)::INT AS second,
    amount,
    amount < 0 AS is_debt,
    sha256(concat_ws(
        '||', source_system, id, status_label, card_label, city_label,
        happened_at::DATE, hour(happened_at), minute(happened_at), second(happened_at), amount
    )) AS transaction_key,
    CASE
        WHEN time <> '' AND happened_at IS NULL THEN 'invalid_time'
        WHEN amount IS NULL THEN 'missing_amount'
        WHEN abs(amount) > amount_ceiling THEN 'amount_out_of_range'
        WHEN id IS NULL THEN 'missing_id'
    END AS reject_reason,
    time, field, discount, balance_before, is_weekend, _source_file, ingested_at
FROM $rows
