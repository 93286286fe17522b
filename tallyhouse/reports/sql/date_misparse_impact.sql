WITH readings AS (
    SELECT
        final_price,
        is_day_first AND day(bought_on) <= 12 AND day(bought_on) <> month(bought_on) AS ambiguous,
        date_trunc('month', bought_on)::DATE AS true_month,
        if(ambiguous, date_trunc('month', try_strptime(purchase_date, '%m-%d-%Y'))::DATE,
            true_month)
            AS misread_month
    FROM dated_purchases
    WHERE bought_on IS NOT NULL
)
SELECT
    month_start,
    (SELECT count(*) FROM readings WHERE true_month = month_start) AS item_count,
    (SELECT count(*) FROM readings WHERE true_month = month_start AND ambiguous) AS ambiguous_items,
    (SELECT coalesce(sum(final_price), 0) FROM readings WHERE true_month = month_start)
        ::DECIMAL(28, 2) AS revenue,
    (SELECT coalesce(sum(final_price), 0) FROM readings WHERE misread_month = month_start)
        ::DECIMAL(28, 2) AS misread_revenue
FROM (SELECT DISTINCT unnest([true_month, misread_month]) AS month_start FROM readings)
