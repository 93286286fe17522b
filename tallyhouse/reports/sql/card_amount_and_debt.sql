SELECT label AS card_type, txn_count, total_amount, total_debt, avg_debt
FROM label_amount_and_debt
WHERE attribute = 'card_type'
ORDER BY total_amount DESC
