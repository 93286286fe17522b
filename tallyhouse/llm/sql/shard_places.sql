-- A document goes to the sixteenth of all bytes in which its middle lies.
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), laid_out AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id) - size AS byte_offset, sum(size) OVER () AS total
    FROM sized
), cut AS (
    SELECT *, ((2 * byte_offset + size) * 16 // (2 * total))::INTEGER AS shard FROM laid_out
)
SELECT doc_id, size, shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot,
       byte_offset::BIGINT AS byte_offset
FROM cut
