SELECT * EXCLUDE (is_day_first, is_year_first, bought_on)
    REPLACE (CASE WHEN is_day_first THEN bought_on END AS purchase_date)
FROM dated_purchases
