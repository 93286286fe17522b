SELECT
    replace(replace(status_titled, 'Failed', 'Fail'), 'Succeed', 'Success') AS status,
    strftime(happened_at, '%H:%M:%S') AS time,
    CASE
        WHEN card_titled IN ('Mastercard', 'Mastcard', 'Master-card') THEN 'Master Card'
        WHEN card_titled IN ('Vsa', 'Visa') THEN 'Visa Card'
        ELSE card_titled
    END AS card_type,
    city_label AS city,
    amount_number AS amount,
    id,
    _source_file,
    strftime(happened_at, '%Y-%m-%d') AS date,
    strftime(happened_at, '%H') AS hour,
    strftime(happened_at, '%M') AS minute,
    strftime(happened_at, '%S') AS second,
    amount_number < 0 AS is_debt
FROM typed_bronze
WHERE source_system = 'trx_10k'
