-- One accepted row per key of the typed rows, in silver's columns and with its field.
SELECT
    transaction_key, source_system, id, status, card_type, city,
    transaction_date, hour, minute, second, amount, is_debt,
    NULL::DECIMAL(18, 2) AS fees,
    discount::DECIMAL(18, 2) AS discount,
    balance_before::DECIMAL(18, 2) AS balance_before,
    flag AS is_weekend,
    _source_file,
    field
FROM (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(is_weekend, '(?i)\s*(t|true|y|yes|1)\s*') THEN true
            WHEN regexp_full_match(is_weekend, '(?i)\s*(f|false|n|no|0)\s*') THEN false
        END AS flag
    FROM judged($rows)
    WHERE reject_reason IS NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_key
    ORDER BY
        ingested_at, field, status, card_type, city, transaction_date, hour, minute, second,
        discount, balance_before, flag, _source_file
)
