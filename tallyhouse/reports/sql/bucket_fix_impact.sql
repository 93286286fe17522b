SELECT
    if(discount_in_percent <= 10 OR discount_in_percent = 25, discount_ranges, 'High discountee')
        AS old_bucket,
    discount_ranges AS new_bucket,
    count(*) AS item_count,
    sum(final_price)::DECIMAL(28, 2) AS revenue
FROM bucketed_purchases
GROUP BY ALL
