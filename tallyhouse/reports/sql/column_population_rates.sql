WITH counts AS (
    SELECT
        source_system,
        count(*) AS row_count,
        count(nullif(COLUMNS([
            'id', 'status', 'card_type', 'city', 'transaction_date', 'amount',
            'fees', 'discount', 'balance_before', 'is_weekend'
        ])::TEXT, ''))
    FROM silver_transactions
    GROUP BY source_system
)
SELECT
    source_system,
    column_name,
    row_count,
    populated_rows,
    (100 * populated_rows / row_count)::DECIMAL(18, 10)::DECIMAL(5, 2) AS populated_pct,
    source_system = 'trx_extra_10k'
        OR column_name NOT IN ('fees', 'discount', 'balance_before', 'is_weekend') AS expected,
    expected AND populated_rows = 0 AS alarm
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (source_system, row_count))
    INTO NAME column_name VALUE populated_rows
)
