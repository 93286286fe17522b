SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_sk,
    full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    day(full_date)::INT AS day,
    dayname(full_date) AS day_name,
    monthname(full_date) AS month_name,
    weekofyear(full_date)::INT AS week_of_year,
    isodow(full_date) >= 6 AS is_weekend,
    (SELECT count(*) FROM silver_transactions WHERE transaction_date = full_date) AS fact_rows
FROM (SELECT DATE '2024-01-01' + range::INT AS full_date FROM range(731))
