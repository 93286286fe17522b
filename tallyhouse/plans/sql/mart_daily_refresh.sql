SELECT *, full_date IN (SELECT full_date FROM daily_summary(inserted_exports)) AS refreshed
FROM daily_summary(merged_silver)
