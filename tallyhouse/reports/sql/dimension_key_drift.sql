SELECT
    s.dimension,
    s.label,
    s.member_id AS stored_id,
    same_label.member_id AS rebuilt_id,
    same_key.label AS label_at_stored_id,
    s.member_id IS DISTINCT FROM same_label.member_id AS drifted,
    if(drifted, coalesce(same_label.fact_rows, 0), 0) AS affected_rows
FROM stored_members s
LEFT JOIN gold_star_rebuild same_label
    ON same_label.dimension = s.dimension AND same_label.label = s.label
LEFT JOIN gold_star_rebuild same_key
    ON same_key.dimension = s.dimension AND same_key.member_id = s.member_id
