-- The landed exports as bronze rows.
SELECT * RENAME (file_name AS _source_file, delivered_at AS ingested_at) FROM landed_exports
