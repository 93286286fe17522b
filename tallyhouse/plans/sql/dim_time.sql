SELECT
    h * 100 + m AS time_id,
    h AS hour,
    m AS minute,
    CASE
        WHEN h < 5 OR h > 20 THEN 'Night'
        WHEN h < 12 THEN 'Morning'
        WHEN h < 17 THEN 'Afternoon'
        ELSE 'Evening'
    END AS time_of_day,
    (SELECT count(*) FROM silver_transactions t WHERE t.hour = h AND t.minute = m) AS fact_rows
FROM (SELECT (range // 60)::INT AS h, (range % 60)::INT AS m FROM range(1440))
