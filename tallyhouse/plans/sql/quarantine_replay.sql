SELECT
    source_system, time, id, amount, transaction_date, hour, minute, second,
    coalesce(reject_reason, 'recovered') AS outcome,
    CASE WHEN reject_reason IS NULL THEN transaction_key END AS transaction_key
FROM judged(typed_with_repaired_time)
