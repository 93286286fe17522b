WITH lines AS (
    SELECT
        *,
        if(
            source_system = 'trx_extra_10k',
            [
                'id', 'status', 'time', 'card_type', 'city', 'amount',
                'field', 'discount', 'balance_before', 'is_weekend'
            ],
            ['status', 'time', 'card_type', 'city', 'amount', 'id']
        ) AS declared,
        NOT is_blank AND NOT is_header AS is_data
    FROM export_fields
),
files AS (
    SELECT
        source_system,
        file_name,
        declared,
        list_transform(
            coalesce(any_value(fields) FILTER (is_header), []), lambda name: lower(trim(name, ' '))
        ) AS names,
        count(*) FILTER (is_blank) AS blank_lines,
        count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND len(fields) < len(declared)) AS short_lines,
        count(*) FILTER (is_data AND len(fields) > len(declared)) AS long_lines
    FROM lines
    GROUP BY source_system, file_name, declared
)
SELECT
    source_system,
    file_name,
    names = declared AS header_matches,
    array_to_string(list_filter(names, lambda name: name NOT IN declared), ',') AS unknown_columns,
    array_to_string(list_filter(declared, lambda name: name NOT IN names), ',') AS missing_columns,
    blank_lines,
    data_lines,
    short_lines,
    long_lines
FROM files
