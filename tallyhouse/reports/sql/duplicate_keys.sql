SELECT
    transaction_key,
    source_system,
    count(*) AS row_count,
    count(DISTINCT _source_file) AS file_count,
    count(DISTINCT (status, card_type, city, field, discount, balance_before)) AS variant_count
FROM judged_bronze
WHERE reject_reason IS NULL
GROUP BY transaction_key, source_system
HAVING row_count > 1
