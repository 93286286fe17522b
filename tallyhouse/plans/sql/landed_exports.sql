-- The data lines of the archived exports under their sources' declared types.
WITH lines AS (
    SELECT
        *,
        list_transform(fields, lambda field: nullif(field, '')) AS f,
        source_system = 'trx_extra_10k' AS is_wide,
        source_system IN ('trx_10k', 'trx_99') AS is_numeric,
        if(is_wide, f[2:], f) AS base,
        if(is_wide, f[1], f[6]) AS raw_id
    FROM export_fields
    WHERE NOT is_blank AND NOT is_header
)
SELECT
    source_system,
    file_name,
    base[1] AS status,
    base[2] AS time,
    base[3] AS card_type,
    base[4] AS city,
    CASE WHEN is_numeric AND regexp_full_match(
        base[5], '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*|-?Inf'
    ) THEN try_cast(base[5] AS FLOAT) END AS amount_number,
    CASE WHEN NOT is_numeric THEN base[5] END AS amount_text,
    CASE WHEN is_numeric AND regexp_full_match(raw_id, '[+-]?\d+')
        THEN try_cast(raw_id AS BIGINT) END AS id_number,
    CASE WHEN NOT is_numeric THEN raw_id END AS id_text,
    CASE WHEN is_wide AND regexp_full_match(f[7], '[+-]?\d+')
        THEN try_cast(f[7] AS INT) END AS field,
    CASE WHEN is_wide AND regexp_full_match(f[8], '[+-]?\d+')
        THEN try_cast(f[8] AS INT) END AS discount,
    CASE WHEN is_wide AND regexp_full_match(f[9], '[+-]?\d+')
        THEN try_cast(f[9] AS INT) END AS balance_before,
    CASE WHEN is_wide THEN f[10] END AS is_weekend,
    delivered_at
FROM lines
