WITH sides AS (
    SELECT
        category,
        count(final_price) FILTER (is_discounted) AS discounted_items,
        count(final_price) FILTER (is_undiscounted) AS undiscounted_items,
        avg(final_price) FILTER (is_discounted) AS d,
        nullif(avg(final_price) FILTER (is_undiscounted), 0) AS u,
        var_samp(final_price) FILTER (is_discounted) / discounted_items AS d_noise,
        var_samp(final_price) FILTER (is_undiscounted) / undiscounted_items AS u_noise,
        196 * sqrt(d_noise / pow(u, 2) + u_noise * pow(d, 2) / pow(u, 4)) AS margin
    FROM bucketed_purchases
    GROUP BY category
)
SELECT
    category,
    discounted_items,
    undiscounted_items,
    100 * (d - u) / u AS lift_pct,
    lift_pct - margin AS lift_low_pct,
    lift_pct + margin AS lift_high_pct,
    coalesce(abs(lift_pct) > margin, false) AS is_significant
FROM sides
