WITH effects AS (
    SELECT
        category,
        nullif(avg(final_price) FILTER (is_undiscounted), 0) AS base,
        100 * (avg(final_price) FILTER (is_discounted) - base) / base AS lift,
        100 * (avg(price) FILTER (is_discounted) - avg(price) FILTER (is_undiscounted)) / base
            AS list_effect
    FROM bucketed_purchases
    WHERE price IS NOT NULL AND final_price IS NOT NULL
    GROUP BY category
)
SELECT
    category,
    lift::DECIMAL(28, 9)::DECIMAL(18, 2) AS lift_pct,
    list_effect::DECIMAL(28, 9)::DECIMAL(18, 2) AS list_price_effect_pct,
    (lift - list_effect)::DECIMAL(28, 9)::DECIMAL(18, 2) AS markdown_effect_pct
FROM effects
