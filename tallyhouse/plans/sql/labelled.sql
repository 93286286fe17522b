-- The rows with the label of their status, card and city.
SELECT
    r.*,
    CASE
        WHEN lower(trim(status, ' ')) IN ('fail', 'failed') THEN 'Fail'
        WHEN lower(trim(status, ' ')) IN ('succeed', 'success') THEN 'Success'
        ELSE trim(s.titled, ' ')
    END AS status_label,
    CASE
        WHEN lower(trim(card_type, ' ')) IN ('mastcard', 'master card', 'master-card', 'mastercard')
            THEN 'Master Card'
        WHEN lower(trim(card_type, ' ')) IN ('visa', 'visa card', 'vsa') THEN 'Visa Card'
        ELSE trim(c.titled, ' ')
    END AS card_label,
    CASE
        WHEN lower(trim(city, ' ')) IN ('tehr@n', 'tehranan', 'thr', 'thran') THEN 'Tehran'
        ELSE trim(l.titled, ' ')
    END AS city_label,
    s.titled AS status_titled,
    c.titled AS card_titled,
    l.titled AS city_titled
FROM $rows r
LEFT JOIN title_cased($rows) s ON s.raw = status
LEFT JOIN title_cased($rows) c ON c.raw = card_type
LEFT JOIN title_cased($rows) l ON l.raw = city
