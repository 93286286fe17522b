SELECT * FROM deduplicated(typed_whole_files)
