SELECT
    ['both', 'category', 'payment_method', 'total'][1 + grouping(category, payment_method)]
        AS grain,
    category,
    payment_method,
    count(*) AS item_count,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(final_price), 0)::DECIMAL(28, 2) AS revenue,
    (
        100 * revenue / (SELECT nullif(sum(final_price), 0) FROM staging_ecom_data)
    )::DECIMAL(28, 12)::DECIMAL(18, 2) AS share_pct
FROM staging_ecom_data
GROUP BY CUBE (category, payment_method)
HAVING item_count > 0
