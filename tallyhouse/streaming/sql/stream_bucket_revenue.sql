SELECT
    date_trunc('month', purchase_date)::DATE AS month_start,
    category,
    discount_ranges,
    count(*) AS item_count,
    coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue
FROM bucketed_purchases
GROUP BY ALL
