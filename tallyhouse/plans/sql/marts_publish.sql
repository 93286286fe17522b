SELECT * FROM mart_coverage(silver_with_time_keys)
