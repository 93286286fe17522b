SELECT
    transaction_key,
    source_system,
    id AS source_id,
    date_sk,
    time_id,
    c.member_id AS card_id,
    l.member_id AS location_id,
    s.member_id AS status_id,
    amount,
    coalesce(fees, 0) AS fees,
    coalesce(discount, 0) AS discount,
    coalesce(balance_before, 0) AS balance_before,
    is_debt,
    CASE WHEN date_sk IS NOT NULL THEN isodow(transaction_date) >= 6 END AS is_weekend,
    _source_file
FROM with_time_keys(silver_transactions)
LEFT JOIN dim_upsert c ON c.dimension = 'card' AND c.label = card_type
LEFT JOIN dim_upsert l ON l.dimension = 'location' AND l.label = city
LEFT JOIN dim_upsert s ON s.dimension = 'status' AND s.label = status
