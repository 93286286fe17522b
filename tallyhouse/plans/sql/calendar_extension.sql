WITH sales AS (
    SELECT year(transaction_date) AS year, count(*) AS fact_rows, sum(amount) AS total_amount
    FROM silver_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT year, year - row_number() OVER (ORDER BY year) AS run
    FROM (SELECT year FROM sales UNION SELECT unnest([2024, 2025]))
)
SELECT
    year::INT AS year,
    year NOT IN (2024, 2025) AS is_added,
    dayofyear(make_date(year, 12, 31)) AS day_count,
    coalesce(fact_rows, 0) AS fact_rows,
    coalesce(total_amount, 0)::DECIMAL(28, 2) AS total_amount
FROM runs
LEFT JOIN sales USING (year)
WHERE run = (SELECT run FROM runs WHERE year = 2024)
