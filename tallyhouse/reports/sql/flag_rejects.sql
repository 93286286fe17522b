SELECT source_system, id, transaction_date, hour, minute, second, amount, reject_reason
FROM judged_bronze
