SELECT
    *,
    CASE
        WHEN discount_in_percent IS NULL OR discount_in_percent > 25 THEN 'High discount'
        WHEN discount_in_percent > 10 THEN 'Medium discount'
        WHEN discount_in_percent <> 0 THEN 'Low discount'
        ELSE 'No discount'
    END AS discount_ranges,
    discount_in_percent > 0 AS is_discounted,
    coalesce(discount_in_percent, 0) = 0 AS is_undiscounted
FROM ecom_reload
