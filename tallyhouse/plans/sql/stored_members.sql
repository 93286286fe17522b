SELECT 'card' AS dimension, card_provider AS label, card_id AS member_id FROM stored_dim_card
UNION ALL
SELECT 'location', city_name, location_id FROM stored_dim_location
UNION ALL
SELECT 'status', status_label, status_id FROM stored_dim_status
