SELECT * EXCLUDE (is_day_first, is_year_first, bought_on) REPLACE (bought_on AS purchase_date)
FROM dated_purchases
