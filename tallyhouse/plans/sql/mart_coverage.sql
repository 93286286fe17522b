-- What each mart would hold of silver rows with their date_sk, and what it would leave out.
WITH placed AS (
    SELECT
        amount,
        unnest([
            'mart_daily_city_card', 'mart_hourly_volume', 'mart_success_fail_by_city_card',
            'mart_weekend_vs_weekday', 'mart_top_cities'
        ]) AS mart,
        unnest([
            [date_sk::TEXT, city, card_type, status],
            [hour::TEXT],
            [city, card_type],
            [if(date_sk IS NULL, NULL, isodow(transaction_date) >= 6)::TEXT],
            [city]
        ]) AS mart_row,
        status
    FROM (SELECT 1) LEFT JOIN $rows ON true
),
linked AS (
    SELECT
        *,
        list_bool_and(list_transform(
            list_append(mart_row, status), lambda part: coalesce(part, '') <> ''
        )) AS is_linked
    FROM placed
)
SELECT
    mart,
    count(DISTINCT mart_row) FILTER (is_linked) AS mart_rows,
    count(*) FILTER (is_linked) AS txn_count,
    coalesce(sum(amount) FILTER (is_linked), 0)::DECIMAL(28, 2) AS total_amount,
    count(amount) FILTER (NOT is_linked) AS unlinked_rows
FROM linked
GROUP BY mart
