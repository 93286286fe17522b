SELECT *
FROM label_merge_suggestions s
ANTI JOIN stored_members m ON m.label = s.label
    AND m.dimension = replace(replace(attribute, 'card_type', 'card'), 'city', 'location')
WHERE distance <= 1 AND suggested_rows >= 20 * label_rows
