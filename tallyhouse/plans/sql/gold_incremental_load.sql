WITH unseen AS (
    SELECT dimension, label FROM label_uses(inserted_exports) WHERE label <> ''
    EXCEPT
    SELECT dimension, label FROM dim_upsert
),
grown AS (
    SELECT dimension, label, member_id FROM dim_upsert
    UNION ALL
    SELECT
        dimension,
        label,
        (SELECT coalesce(max(member_id), 0) FROM dim_upsert d WHERE d.dimension = unseen.dimension)
            + row_number() OVER (PARTITION BY dimension ORDER BY label)
    FROM unseen
)
SELECT
    transaction_key,
    source_system,
    date_sk,
    time_id,
    c.member_id AS card_id,
    l.member_id AS location_id,
    s.member_id AS status_id,
    amount
FROM with_time_keys(inserted_exports)
LEFT JOIN grown c ON c.dimension = 'card' AND c.label = card_type
LEFT JOIN grown l ON l.dimension = 'location' AND l.label = city
LEFT JOIN grown s ON s.dimension = 'status' AND s.label = status
