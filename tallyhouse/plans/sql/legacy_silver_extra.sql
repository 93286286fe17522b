SELECT
    trim(id_text, ' ') AS id,
    trim(replace(replace(status_titled, 'Failed', 'Fail'), 'Succeed', 'Success'), ' ') AS status,
    happened_at AS time,
    trim(replace(card_titled, 'Mastercard', 'Master Card'), ' ') AS card_type,
    trim(city_titled, ' ') AS city,
    amount_float AS amount,
    field,
    discount,
    balance_before,
    trim(is_weekend, ' ') AS is_weekend,
    trim(_source_file, ' ') AS _source_file,
    strftime(happened_at, '%Y-%m-%d') AS date,
    strftime(happened_at, '%H') AS hour,
    strftime(happened_at, '%M') AS minute,
    strftime(happened_at, '%S') AS second
FROM typed_bronze
WHERE source_system = 'trx_extra_10k'
