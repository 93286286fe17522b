-- The four bronze tables in one shape.
SELECT 'trx_10k' AS source_system, * RENAME (amount AS amount_number, id AS id_number)
FROM trx_10k
UNION ALL BY NAME
SELECT 'trx_99' AS source_system, * RENAME (amount AS amount_number, id AS id_number)
FROM trx_99
UNION ALL BY NAME
SELECT 'trx_extra_10k' AS source_system, * RENAME (amount AS amount_text, id AS id_text)
FROM trx_extra_10k
UNION ALL BY NAME
SELECT 'trx_small' AS source_system, * RENAME (amount AS amount_text, id AS id_text)
FROM trx_small
