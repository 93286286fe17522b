-- The archived lines of the known sources, split into fields, with each file's header marked.
SELECT
    *,
    regexp_full_match(line_text, '\s*') AS is_blank,
    line_no = min(line_no) FILTER (NOT is_blank) OVER (PARTITION BY source_system, file_name)
        AS is_header,
    list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')
    ) AS fields
FROM export_lines
WHERE source_system IN ('trx_10k', 'trx_99', 'trx_extra_10k', 'trx_small')
