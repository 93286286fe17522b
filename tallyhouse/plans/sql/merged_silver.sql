SELECT * FROM silver_with_field
UNION ALL
SELECT * FROM inserted_exports
