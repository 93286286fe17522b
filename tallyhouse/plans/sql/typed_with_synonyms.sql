SELECT t.* REPLACE (
    coalesce(s.final_label, status_label) AS status_label,
    coalesce(c.final_label, card_label) AS card_label,
    coalesce(l.final_label, city_label) AS city_label
)
FROM typed_bronze t
LEFT JOIN followed_to_the_end(approved_suggestions) s
    ON s.attribute = 'status' AND s.label = status_label
LEFT JOIN followed_to_the_end(approved_suggestions) c
    ON c.attribute = 'card_type' AND c.label = card_label
LEFT JOIN followed_to_the_end(approved_suggestions) l
    ON l.attribute = 'city' AND l.label = city_label
