SELECT
    transaction_key, source_system, id, status, card_type, city, transaction_date, amount,
    greatest(-amount, 0) AS debt
FROM silver_transactions
WHERE status IN ('Success', 'Fail')
