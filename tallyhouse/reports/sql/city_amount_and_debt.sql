SELECT label AS city, txn_count, total_amount, total_debt, avg_debt
FROM label_amount_and_debt
WHERE attribute = 'city'
ORDER BY total_amount DESC
