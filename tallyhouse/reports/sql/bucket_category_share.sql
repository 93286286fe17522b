SELECT
    discount_ranges,
    category,
    count(*) AS item_count,
    (
        100 * item_count / sum(item_count) OVER (PARTITION BY discount_ranges)
    )::DECIMAL(18, 10)::DECIMAL(5, 2) AS share_pct
FROM bucketed_purchases
GROUP BY discount_ranges, category
