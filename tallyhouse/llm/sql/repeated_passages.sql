-- Every window of twenty words is listed, and all but the first of each wording are removed.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS word_list
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place
    FROM split
), worded AS (
    SELECT doc_id, place, word,
           CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS wording
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), compared AS (
    SELECT doc_id, place, word,
           wording IS NOT NULL
               AND row_number() OVER (PARTITION BY wording ORDER BY doc_id, place) > 1 AS repeats
    FROM worded
), decided AS (
    SELECT doc_id, place, word,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM compared
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN decided USING (doc_id)
GROUP BY doc_id
