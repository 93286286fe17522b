SELECT
    CASE
        WHEN is_day_first THEN 'DMY (DD-MM-YYYY)'
        WHEN is_year_first THEN 'ISO (YYYY-MM-DD)'
        ELSE 'UNMATCHED: ' || purchase_date
    END AS format_type,
    count(*) AS row_count
FROM dated_purchases
GROUP BY format_type
ORDER BY row_count DESC
