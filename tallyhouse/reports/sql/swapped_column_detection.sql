WITH homes AS (
    SELECT value, column_name AS home
    FROM lowered_values(bronze_rows)
    GROUP BY value, column_name
    QUALIFY 1 = row_number() OVER (PARTITION BY value ORDER BY count(*) DESC, column_name DESC)
),
ballots AS (
    SELECT *, unnest(['status', 'card_type', 'city']) AS candidate
    FROM lowered_values(export_rows)
    LEFT JOIN homes USING (value)
)
SELECT
    source_system,
    _source_file AS file_name,
    column_name,
    count(*) AS filled_rows,
    (100 * count(*) FILTER (home = column_name) / count(*))::DECIMAL(18, 10)::DECIMAL(5, 2)
        AS familiar_pct,
    candidate AS looks_like,
    candidate <> column_name AS is_misplaced
FROM ballots
GROUP BY source_system, _source_file, column_name, candidate
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_system, _source_file, column_name
    ORDER BY count(*) FILTER (home = candidate) DESC, is_misplaced, candidate DESC
)
