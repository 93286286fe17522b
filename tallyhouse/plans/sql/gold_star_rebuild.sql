SELECT
    dimension,
    label,
    row_number() OVER (PARTITION BY dimension ORDER BY label) AS member_id,
    count(*) AS fact_rows,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM label_uses(silver_transactions)
WHERE label <> ''
GROUP BY dimension, label
