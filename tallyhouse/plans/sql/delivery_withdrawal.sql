-- The replacement is the row that a load without the doubtful files has.
WITH vouched AS (
    SELECT transaction_key, _source_file AS replacement_file
    FROM deduplicated(typed_without_doubtful_files)
)
SELECT transaction_key, source_system, amount, _source_file AS withdrawn_file, replacement_file
FROM silver_transactions
SEMI JOIN doubtful_files USING (source_system, _source_file)
LEFT JOIN vouched USING (transaction_key)
