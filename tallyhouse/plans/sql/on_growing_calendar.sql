-- Silver rows with a date_sk if no empty year lies between theirs and 2024 or 2025.
WITH runs AS (
    SELECT year, year - row_number() OVER (ORDER BY year) AS run
    FROM (SELECT year(transaction_date) AS year FROM $rows UNION SELECT unnest([2024, 2025]))
)
SELECT
    r.*,
    CASE WHEN run = (SELECT run FROM runs WHERE year = 2024)
        THEN strftime(transaction_date, '%Y%m%d')::INT END AS date_sk
FROM $rows r
LEFT JOIN runs ON runs.year = year(transaction_date)
