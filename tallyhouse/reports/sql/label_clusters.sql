WITH RECURSIVE links AS MATERIALIZED (
    SELECT attribute, label, other FROM close_labels WHERE distance <= 1
),
reach AS (
    SELECT attribute, label, label_rows, label AS relative FROM label_frequencies
    UNION
    SELECT r.attribute, r.label, r.label_rows, l.other
    FROM reach r
    JOIN links l ON l.attribute = r.attribute AND l.label = r.relative
)
SELECT
    r.attribute,
    r.label,
    r.label_rows,
    first(f.label ORDER BY f.label_rows DESC, f.label) AS canonical_label,
    count(*) AS cluster_labels,
    sum(f.label_rows)::BIGINT AS cluster_rows
FROM reach r
JOIN label_frequencies f ON f.attribute = r.attribute AND f.label = r.relative
GROUP BY ALL
