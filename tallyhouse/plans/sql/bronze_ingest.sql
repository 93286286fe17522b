SELECT * EXCLUDE (delivered_at) FROM landed_exports
