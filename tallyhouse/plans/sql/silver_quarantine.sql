SELECT
    status, time, card_type, city, amount, id, _source_file,
    transaction_date, hour, minute, second, is_debt, source_system, transaction_key, reject_reason,
    field, discount, balance_before, is_weekend
FROM judged_bronze
WHERE reject_reason IS NOT NULL
