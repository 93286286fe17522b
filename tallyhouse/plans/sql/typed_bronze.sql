SELECT *, 5000000 AS amount_ceiling FROM typed(bronze_rows)
