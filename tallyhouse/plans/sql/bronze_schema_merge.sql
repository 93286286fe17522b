WITH loaded AS (
    SELECT unnest([1, 3, 4]) AS load_no, * FROM trx_small
    UNION ALL BY NAME
    SELECT 2 AS load_no, * FROM trx_extra_10k
),
counts AS (
    SELECT
        range::INT AS number,
        count(load_no) AS row_count,
        count(COLUMNS(loaded.* EXCLUDE (load_no)))
    FROM range(1, 5) LEFT JOIN loaded ON load_no = range
    GROUP BY range
)
SELECT
    number AS load_no,
    column_name,
    list_position(
        [
            'status', 'time', 'card_type', 'city', 'amount', 'id', '_source_file', 'ingested_at',
            'field', 'discount', 'balance_before', 'is_weekend'
        ],
        column_name
    ) AS column_no,
    number < 4 AS applied,
    row_count,
    filled_rows
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (number, row_count))
    INTO NAME column_name VALUE filled_rows
)
WHERE number > 1 OR column_no <= 8
