-- What the streamed star holds per member, apart from the keys, which depend on arrival.
SELECT
    dimension,
    label,
    is_new,
    coalesce(fact_rows, 0) AS fact_rows,
    coalesce(total_amount, 0) AS total_amount
FROM dim_upsert
LEFT JOIN gold_star_rebuild USING (dimension, label)
