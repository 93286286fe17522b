SELECT
    attribute, label, label_rows, other AS suggested_label, other_rows AS suggested_rows, distance
FROM close_labels
WHERE other_rows > label_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY attribute, label ORDER BY distance, other_rows DESC, other
)
