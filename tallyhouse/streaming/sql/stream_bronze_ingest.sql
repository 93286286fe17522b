SELECT
    source_system,
    file_name,
    count(*) AS row_count,
    count(*) - count(time) AS null_times,
    count(*) - count(amount_number) - count(amount_text) AS null_amounts,
    count(*) - count(id_number) - count(id_text) AS null_ids
FROM bronze_ingest
GROUP BY source_system, file_name
