WITH unseen AS (
    SELECT dimension, label FROM label_uses(silver_transactions) WHERE label <> ''
    EXCEPT
    SELECT dimension, label FROM stored_members
)
SELECT *, false AS is_new FROM stored_members
UNION ALL
SELECT
    dimension,
    label,
    (SELECT coalesce(max(member_id), 0) FROM stored_members s WHERE s.dimension = unseen.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY label),
    true
FROM unseen
