WITH tiers AS (
    SELECT
        product_id,
        1 + 4 * (row_number() OVER (ORDER BY count(*) DESC, product_id) - 1) // count(*) OVER ()
            AS tier
    FROM ecom_reload
    WHERE year(purchase_date) = 2024 AND product_id IS NOT NULL
    GROUP BY product_id
)
SELECT
    coalesce(tier, 0)::INT AS speed_tier,
    discount_ranges,
    count(*) AS item_count,
    count(DISTINCT product_id) AS product_count,
    (
        100 * item_count / sum(item_count) OVER (PARTITION BY speed_tier)
    )::DECIMAL(18, 10)::DECIMAL(5, 2) AS share_pct
FROM bucketed_purchases
LEFT JOIN tiers USING (product_id)
WHERE year(purchase_date) = 2025 AND product_id IS NOT NULL
GROUP BY speed_tier, discount_ranges
