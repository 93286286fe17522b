SELECT
    city,
    status,
    count(*) AS txn_count,
    (((sum(debt) * 2000000)::HUGEINT + txn_count) // (2 * txn_count) * 0.000001)::DECIMAL(22, 6)
        AS avg_debt
FROM status_extracts
WHERE city = 'Tehran'
GROUP BY city, status
