SELECT
    transaction_date,
    hour,
    count(*) AS txn_count,
    count(*) FILTER (status = 'Success') AS success_count,
    count(*) FILTER (status = 'Fail') AS fail_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM silver_transactions
WHERE hour IS NOT NULL
GROUP BY transaction_date, hour
