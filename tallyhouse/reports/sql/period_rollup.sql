SELECT
    ['month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, month))] AS grain,
    year,
    quarter,
    month,
    count(transaction_key) AS txn_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    sum(greatest(-amount, 0))::DECIMAL(28, 2) AS total_debt,
    coalesce(sum(discount), 0)::DECIMAL(28, 2) AS total_discount,
    (100 * count(*) FILTER (status = 'Fail') / nullif(txn_count, 0))::DECIMAL(18, 10)::DECIMAL(5, 2)
        AS fail_rate_pct
FROM dim_date
LEFT JOIN silver_transactions ON transaction_date = full_date
GROUP BY ROLLUP (year, quarter, month)
