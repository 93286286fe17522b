WITH gold AS (
    SELECT 1 AS load_no, * FROM gold_state(built_on_growing_calendar)
    UNION ALL
    SELECT 2, * FROM gold_state(merged_on_growing_calendar)
),
loaded AS (
    SELECT 1 AS since, reject_reason FROM judged_bronze
    UNION ALL
    SELECT 2, reject_reason FROM judged(typed_exports)
),
set_aside AS (
    SELECT
        load_no,
        (SELECT count(reject_reason) FROM loaded WHERE since <= load_no) AS rejected,
        (SELECT count(*) FROM loaded WHERE since <= load_no) - row_count AS not_in_silver
    FROM gold
    WHERE table_name = 'silver'
)
SELECT * FROM gold
UNION ALL
SELECT load_no, 'quarantine', rejected, NULL, NULL FROM set_aside
UNION ALL
SELECT load_no, 'copies', not_in_silver - rejected, NULL, NULL FROM set_aside
