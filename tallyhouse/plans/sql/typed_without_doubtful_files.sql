SELECT * FROM typed_bronze ANTI JOIN doubtful_files USING (source_system, _source_file)
