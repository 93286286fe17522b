SELECT * FROM deduplicated(typed_with_synonyms)
