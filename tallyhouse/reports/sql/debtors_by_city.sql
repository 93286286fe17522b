-- The mean is rounded in whole numbers.
SELECT
    city,
    count(DISTINCT id) AS account_count,
    count(DISTINCT id) FILTER (amount < 0) AS debtor_count,
    (100 * debtor_count / account_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS debtor_pct,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS total_debt,
    (
        ((total_debt * 200)::HUGEINT + debtor_count) // nullif(2 * debtor_count, 0) * 0.01
    )::DECIMAL(18, 2) AS debt_per_debtor
FROM silver_transactions
GROUP BY city
