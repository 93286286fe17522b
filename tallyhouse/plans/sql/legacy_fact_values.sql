-- The first version's fact without its generated row id.
SELECT
    id AS transaction_id,
    CASE WHEN year(time) IN (2024, 2025) THEN replace(date, '-', '')::INT END AS date_sk,
    (hour || minute)::INT AS time_id,
    card_id,
    location_id,
    status_id,
    amount,
    coalesce(field, 0) AS fees,
    coalesce(discount, 0) AS discount,
    coalesce(balance_before, 0) AS balance_before,
    is_weekend,
    _source_file
FROM legacy_silver_extra
LEFT JOIN stored_dim_card ON card_provider = card_type
LEFT JOIN stored_dim_location ON city_name = city
LEFT JOIN stored_dim_status ON status_label = status
