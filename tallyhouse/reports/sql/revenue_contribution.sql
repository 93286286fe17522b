WITH combinations AS (
    SELECT
        sum(final_price)::DECIMAL(28, 2) AS category_revenue,
        discount_in_percent,
        category,
        payment_method,
        (SELECT sum(final_price)::DECIMAL(28, 2) FROM staging_ecom_data) AS total_revenue,
        discount_ranges
    FROM bucketed_purchases
    GROUP BY discount_in_percent, category, payment_method, discount_ranges
)
SELECT
    * EXCLUDE (discount_ranges),
    (100 * category_revenue / nullif(total_revenue, 0))::DECIMAL(28, 12)::DECIMAL(18, 2)
        AS contribution_percentage,
    discount_ranges
FROM combinations
ORDER BY contribution_percentage, category, payment_method, discount_in_percent
LIMIT 100
