SELECT
    user_id,
    product_id,
    price,
    discount_in_percent,
    final_price,
    CASE WHEN coalesce(discount_in_percent, 0) BETWEEN 0 AND 100 THEN
        (price::DECIMAL(28, 2) * (100 - coalesce(discount_in_percent, 0)) * 0.01)::DECIMAL(18, 2)
    END AS expected_price,
    (final_price::DECIMAL(19, 2) - expected_price)::DECIMAL(19, 2) AS difference,
    CASE
        WHEN price IS NULL OR final_price IS NULL THEN 'missing_price'
        WHEN discount_in_percent NOT BETWEEN 0 AND 100 THEN 'discount_out_of_range'
        WHEN abs(difference) > 0.01 THEN 'price_mismatch'
    END AS problem
FROM staging_ecom_data
WHERE problem IS NOT NULL
