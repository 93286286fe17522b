SELECT * FROM daily_summary(silver_with_field)
