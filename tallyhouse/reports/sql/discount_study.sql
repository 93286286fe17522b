SELECT
    r.*,
    avg_list_price_before_discount,
    category AS top_category,
    share_pct AS top_category_share_pct,
    rank() OVER (ORDER BY r.bucket_revenue DESC NULLS LAST)::INT AS revenue_rank
FROM bucket_revenue r
JOIN bucket_list_price USING (discount_ranges)
JOIN (
    SELECT * FROM bucket_category_share
    QUALIFY 1 = row_number() OVER (PARTITION BY discount_ranges ORDER BY item_count DESC, category)
) USING (discount_ranges)
