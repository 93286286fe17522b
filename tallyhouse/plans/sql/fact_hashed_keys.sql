SELECT
    transaction_key,
    date_sk,
    time_id,
    sha256(nullif(card_type, '')) AS card_key,
    sha256(nullif(city, '')) AS location_key,
    sha256(nullif(status, '')) AS status_key,
    amount
FROM with_time_keys(silver_transactions)
