SELECT * FROM deduplicated(typed_bronze)
