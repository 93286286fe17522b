SELECT * FROM on_growing_calendar(merged_silver)
