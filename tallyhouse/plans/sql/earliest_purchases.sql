SELECT
    row_number() OVER (
        ORDER BY
            purchase_date, user_id, product_id, category, price, discount_in_percent, final_price,
            payment_method
    )::INT AS row_no,
    *,
    count(*) OVER () AS table_rows
FROM ecom_reload
QUALIFY row_no <= 10
