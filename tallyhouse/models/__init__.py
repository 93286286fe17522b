"""Statistical models for failure rates, data entry errors and discount effects on demand."""
