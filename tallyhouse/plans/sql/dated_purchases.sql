-- The staged purchases with the date that their text stands for.
SELECT
    *,
    regexp_full_match(purchase_date, '\d\d-\d\d-\d{4}') AS is_day_first,
    regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d') AS is_year_first,
    CASE
        WHEN is_day_first THEN try_strptime(purchase_date, '%d-%m-%Y')::DATE
        WHEN is_year_first THEN try_strptime(purchase_date, '%Y-%m-%d')::DATE
    END AS bought_on
FROM staging_ecom_data
