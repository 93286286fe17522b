SELECT * FROM deduplicated(typed_exports)
