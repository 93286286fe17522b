SELECT
    transaction_key, source_system, id, status, card_type, city, transaction_date, amount,
    _source_file,
    CASE
        WHEN transaction_key IN (SELECT transaction_key FROM inserted_exports) THEN 'inserted'
        WHEN transaction_key IN (SELECT transaction_key FROM silver_of_exports) THEN 'resent'
        ELSE 'kept'
    END AS merge_action
FROM merged_silver
