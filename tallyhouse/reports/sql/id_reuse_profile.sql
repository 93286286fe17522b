SELECT
    source_system,
    id,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT nullif(city, '')) AS city_count,
    count(DISTINCT nullif(card_type, '')) AS card_count,
    first(city ORDER BY city_rows DESC, city) FILTER (city <> '') AS top_city,
    count(DISTINCT transaction_date) AS active_days,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_system, id, city) AS city_rows
    FROM silver_transactions
)
GROUP BY source_system, id
