SELECT
    dayname(transaction_date) AS day_name,
    isodow(transaction_date) >= 6 AS calendar_weekend,
    count(*) FILTER (is_weekend) AS flagged_true,
    count(*) FILTER (NOT is_weekend) AS flagged_false,
    count(*) FILTER (is_weekend IS NULL) AS flag_missing,
    (100 * avg((is_weekend <> (isodow(transaction_date) >= 6))::INT))
        ::DECIMAL(18, 10)::DECIMAL(5, 2)
        AS mismatch_pct
FROM silver_transactions
WHERE source_system = 'trx_extra_10k' AND year(transaction_date) IN (2024, 2025)
GROUP BY ALL
