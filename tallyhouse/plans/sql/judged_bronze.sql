SELECT * FROM judged(typed_bronze)
