-- Of the pages with one payload of 1000 bytes or more, all but the last revisit that one.
WITH stored AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CASE WHEN strlen(html) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored
