-- A row per byte, with the 100 bytes that start there.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
), bytes AS (
    SELECT doc_id, place, hex(content[place:place]) AS byte,
           if(place + 99 <= octet_length(content), content[place:place + 99], NULL) AS passage
    FROM texts, unnest(range(1, octet_length(content) + 1)) places (place)
), repeats AS (
    SELECT doc_id, place, byte,
           passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS starts_repeat
    FROM bytes
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS is_removed
    FROM repeats
), spans AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_span
    FROM covered
)
SELECT doc_id,
       count(byte) AS n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (starts_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
