-- The daily mart over silver rows with their field. The mean is rounded in whole numbers.
SELECT
    transaction_date AS full_date,
    city AS city_name,
    card_type AS card_provider,
    status AS status_label,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    (
        ((sum(amount) * 2000000)::HUGEINT + sign(sum(amount)) * count(*)) // (2 * count(*))
        * 0.000001
    )::DECIMAL(22, 6) AS avg_amount,
    coalesce(sum(field), 0)::DECIMAL(28, 2) AS total_fees
FROM $rows
WHERE year(transaction_date) IN (2024, 2025) AND city <> '' AND card_type <> '' AND status <> ''
GROUP BY ALL
