SELECT * FROM with_time_keys(silver_of_whole_files)
