-- Silver rows with their calendar and clock keys.
SELECT
    *,
    CASE WHEN year(transaction_date) IN (2024, 2025)
        THEN strftime(transaction_date, '%Y%m%d')::INT END AS date_sk,
    hour * 100 + minute AS time_id
FROM $rows
