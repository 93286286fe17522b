WITH means AS (
    SELECT
        category,
        avg(final_price) FILTER (is_discounted) AS d,
        avg(final_price) FILTER (is_undiscounted) AS u
    FROM bucketed_purchases
    GROUP BY category
)
SELECT
    category,
    d::DECIMAL(28, 9)::DECIMAL(18, 2) AS discounted_aov,
    u::DECIMAL(28, 9)::DECIMAL(18, 2) AS non_discounted_aov,
    (100 * (d - u) / nullif(u, 0))::DECIMAL(28, 9)::DECIMAL(18, 2) AS lift_percentage
FROM means
ORDER BY lift_percentage DESC NULLS FIRST
