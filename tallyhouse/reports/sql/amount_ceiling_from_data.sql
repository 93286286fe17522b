WITH sizes AS (
    SELECT source_system, list(abs(amount) ORDER BY abs(amount)) AS sorted
    FROM flag_rejects
    WHERE amount IS NOT NULL
    GROUP BY source_system
),
picked AS (
    SELECT *, sorted[(len(sorted) * permille + 999) // 1000] AS ceiling_amount
    FROM (SELECT *, unnest([500, 990, 995, 999]) AS permille FROM sizes)
)
SELECT
    source_system,
    permille,
    len(sorted) AS amount_rows,
    ceiling_amount,
    len(list_filter(sorted, lambda size: size > ceiling_amount)) AS rows_above,
    len(list_filter(sorted, lambda size: size > 5000000)) AS rows_above_fixed
FROM picked
