WITH items AS (
    SELECT
        *,
        max(purchase_date) OVER account - min(purchase_date) OVER account + 1 AS active_days,
        active_days >= 28 AND count(*) OVER account > 2 * active_days AS shared_account,
        count(*) OVER basket AS basket_items,
        sum(coalesce(final_price, 0)) OVER basket AS basket_value
    FROM bucketed_purchases
    WHERE user_id IS NOT NULL AND purchase_date IS NOT NULL
    WINDOW account AS (PARTITION BY user_id), basket AS (PARTITION BY user_id, purchase_date)
)
SELECT
    shared_account,
    discount_ranges,
    count(*) AS item_count,
    avg(basket_items)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_basket_items,
    avg(basket_value)::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_basket_value,
    avg(basket_value - coalesce(final_price, 0))::DECIMAL(28, 8)::DECIMAL(18, 2) AS avg_other_spend
FROM items
GROUP BY shared_account, discount_ranges
