SELECT
    discount_ranges,
    sum(final_price)::DECIMAL(28, 2) AS bucket_revenue,
    (
        100 * sum(final_price) / (SELECT nullif(sum(final_price), 0) FROM staging_ecom_data)
    )::DECIMAL(28, 12)::DECIMAL(18, 2) AS contribution_percentage,
    count(*) AS order_count
FROM bucketed_purchases
GROUP BY discount_ranges
