SELECT * EXCLUDE (field) FROM silver_with_field
