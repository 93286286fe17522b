WITH cells AS (
    SELECT category, product_id, avg(coalesce(discount_in_percent, 0)) AS x, ln(count(*)) AS y
    FROM ecom_reload
    WHERE category IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
        AND coalesce(discount_in_percent, 0) BETWEEN 0 AND 100
    GROUP BY category, product_id, date_trunc('month', purchase_date)
),
centred AS (
    SELECT
        category,
        product_id,
        CASE WHEN min(x) OVER own < max(x) OVER own THEN x - avg(x) OVER own END AS dx,
        y - avg(y) OVER own AS dy
    FROM cells
    WINDOW own AS (PARTITION BY category, product_id)
)
SELECT
    category,
    count(DISTINCT product_id) AS product_count,
    count(*) AS cell_count,
    exp(10 * sum(dx * dy) / sum(dx * dx)) AS demand_factor
FROM centred
GROUP BY category
