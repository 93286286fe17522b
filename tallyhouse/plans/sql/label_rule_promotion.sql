WITH earlier AS (
    SELECT dimension, attribute, label, count(*) AS rows_before
    FROM label_uses(silver_transactions)
    WHERE label <> ''
    GROUP BY ALL
),
later AS (
    SELECT attribute, label, count(*) AS n, sum(amount) AS amount
    FROM label_uses(silver_with_synonyms)
    GROUP BY ALL
)
SELECT
    attribute,
    e.label,
    d.label AS final_label,
    member_id AS final_member_id,
    rows_before,
    coalesce(n, 0) AS rows_after,
    coalesce(amount, 0)::DECIMAL(28, 2) AS amount_after
FROM earlier e
LEFT JOIN later USING (attribute, label)
LEFT JOIN followed_to_the_end(approved_suggestions) f USING (attribute, label)
JOIN dim_upsert d ON d.dimension = e.dimension AND d.label = coalesce(f.final_label, e.label)
