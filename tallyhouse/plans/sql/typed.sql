-- The labelled rows with their time, amount and id as values.
SELECT
    *,
    CASE
        WHEN source_system IN ('trx_10k', 'trx_extra_10k') THEN if(
            regexp_full_match(time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
            try_strptime(time, '%Y-%m-%d %H:%M:%S'),
            NULL
        )
        WHEN regexp_full_match(time, '\d\d:\d\d \d{4}-\d\d-\d\d')
            THEN try_strptime(time, '%H:%M %Y-%m-%d')
    END AS happened_at,
    regexp_full_match(amount_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS is_number,
    CASE
        WHEN is_number THEN try_cast(amount_text AS DECIMAL(18, 2))
        WHEN abs(amount_number::DOUBLE) < 1e16
            THEN (round(amount_number::DOUBLE * 100)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2)
    END AS amount,
    CASE
        WHEN is_number OR regexp_full_match(amount_text, '(?i)\s*[+-]?(nan|inf|infinity)\s*')
            THEN try_cast(amount_text AS FLOAT)
        ELSE amount_number
    END AS amount_float,
    CASE
        WHEN regexp_full_match(id_text, '\s*[+-]?\d+\s*') THEN try_cast(id_text AS BIGINT)
        ELSE id_number
    END AS id
FROM labelled($rows)
