SELECT
    discount_ranges,
    avg(price)::DECIMAL(28, 9)::DECIMAL(18, 2) AS avg_list_price_before_discount
FROM bucketed_purchases
GROUP BY discount_ranges
