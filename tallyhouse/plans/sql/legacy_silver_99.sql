SELECT
    CASE status_titled
        WHEN 'Failed' THEN 'Fail' WHEN 'Succeed' THEN 'Success' ELSE status_titled END
        AS status,
    happened_at AS time,
    CASE
        WHEN card_titled IN ('Mastercard', 'Mastcard', 'Master-card') THEN 'Master Card'
        WHEN card_titled IN ('Vsa', 'Visa') THEN 'Visa Card'
        ELSE card_titled
    END AS card_type,
    city_label AS city,
    amount_number AS amount,
    id,
    _source_file,
    b.time AS time_raw,
    strftime(happened_at, '%Y-%m-%d') AS date,
    strftime(happened_at, '%H') AS hour,
    strftime(happened_at, '%M') AS minute,
    CASE WHEN amount_number < 0 THEN amount_number::DOUBLE END AS debt
FROM typed_bronze b
WHERE source_system = 'trx_99'
