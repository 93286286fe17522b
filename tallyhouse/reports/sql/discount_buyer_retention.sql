WITH dated AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY user_id) AS first_day
    FROM ecom_reload
    WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL
),
buyers AS (
    SELECT
        user_id,
        date_trunc('month', first_day)::DATE AS cohort_month,
        count(*) FILTER (purchase_date = first_day AND discount_in_percent > 0) > 0
            AS won_by_discount
    FROM dated
    GROUP BY user_id, first_day
),
cohorts AS (
    SELECT cohort_month, won_by_discount, count(*) AS cohort_buyers FROM buyers GROUP BY ALL
)
SELECT
    cohort_month,
    won_by_discount,
    date_diff('month', cohort_month, purchase_date)::INT AS months_since,
    cohort_buyers,
    count(DISTINCT user_id) AS active_buyers,
    coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue,
    (100 * active_buyers / cohort_buyers)::DECIMAL(18, 10)::DECIMAL(5, 2) AS retention_pct
FROM dated
JOIN buyers USING (user_id)
JOIN cohorts USING (cohort_month, won_by_discount)
GROUP BY cohort_month, won_by_discount, months_since, cohort_buyers
