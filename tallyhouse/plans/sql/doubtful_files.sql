-- The files with over a fifth of invalid rows.
SELECT source_system, _source_file
FROM judged_bronze
GROUP BY ALL
HAVING 5 * count(reject_reason) > count(*)
