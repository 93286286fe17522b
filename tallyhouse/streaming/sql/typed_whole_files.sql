-- A file arrives whole, with its earliest line.
SELECT t.* REPLACE (arrival AS ingested_at)
FROM typed_exports t
JOIN (
    SELECT source_system, file_name AS _source_file, min(delivered_at) AS arrival
    FROM export_lines
    GROUP BY ALL
) USING (source_system, _source_file)
