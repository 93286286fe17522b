SELECT * FROM on_growing_calendar(silver_with_field)
