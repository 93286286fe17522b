-- Amount and debt per label, null and empty ones included. The mean is rounded in whole numbers.
SELECT
    attribute,
    label,
    count(*) AS txn_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS total_debt,
    (((total_debt * 2000000)::HUGEINT + txn_count) // (2 * txn_count) * 0.000001)::DECIMAL(22, 6)
        AS avg_debt
FROM label_uses(silver_transactions)
GROUP BY attribute, label
