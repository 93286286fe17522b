SELECT
    status_titled AS status,
    happened_at AS time,
    replace(replace(card_type, 'Vsa', 'Visa'), 'MasterCard', 'Master Card') AS card_type,
    replace(replace(city, 'TEHRAN', 'Tehran'), 'THR', 'Tehran') AS city,
    amount_float AS amount,
    id_text AS id,
    _source_file,
    strftime(happened_at, '%Y-%m-%d') AS date,
    strftime(happened_at, '%H') AS hour,
    strftime(happened_at, '%M') AS minute,
    CASE WHEN amount_float < 0 THEN amount_float::DOUBLE END AS debt
FROM typed_bronze
WHERE source_system = 'trx_small'
