WITH looked_up AS (
    SELECT dimension, label, amount FROM label_uses(silver_transactions)
    ANTI JOIN stored_members USING (dimension, label)
    UNION ALL
    SELECT 'date', strftime(transaction_date, '%Y-%m-%d'), amount
    FROM with_time_keys(silver_transactions)
    WHERE date_sk IS NULL
)
SELECT
    dimension,
    label AS orphan_value,
    if(label <> '', 'unknown', 'missing') AS cause,
    count(*) AS row_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM looked_up
GROUP BY ALL
