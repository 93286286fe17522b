WITH counts AS (
    SELECT source_system, make_timestamp(epoch_us(ingested_at))::DATE AS load_date, count(*) AS n
    FROM bronze_rows
    GROUP BY ALL
),
days AS (
    SELECT
        source_system,
        unnest(
            generate_series(min(load_date), (SELECT max(load_date) FROM counts), INTERVAL 1 DAY)
        )::DATE AS load_date
    FROM counts
    GROUP BY source_system
),
usual AS (
    SELECT
        source_system,
        load_date,
        median(n) OVER (PARTITION BY source_system ORDER BY load_date ROWS 27 PRECEDING) AS so_far
    FROM counts
),
compared AS (
    SELECT
        source_system,
        load_date,
        coalesce(n, 0) AS row_count,
        (
            SELECT arg_max(so_far, u.load_date) FROM usual u
            WHERE u.source_system = d.source_system AND u.load_date < d.load_date
        ) AS usual_rows
    FROM days d
    LEFT JOIN counts USING (source_system, load_date)
)
SELECT
    *,
    CASE WHEN abs(sqrt(row_count) - sqrt(usual_rows)) > 2 THEN CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
    END END AS alert
FROM compared
