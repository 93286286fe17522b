SELECT
    year(full_date)::INT AS year,
    monthname(full_date) AS month_name,
    dayname(full_date) AS day_name,
    card_provider,
    city_name,
    status_label,
    sum(txn_count)::BIGINT AS txn_count,
    sum(total_amount)::DECIMAL(28, 2) AS total_amount
FROM mart_daily_city_card
GROUP BY ALL
ORDER BY txn_count DESC, year, month_name, day_name, card_provider, city_name, status_label
LIMIT 20
