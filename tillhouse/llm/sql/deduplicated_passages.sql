-- What is left of each text without the bytes of 200-byte strings that start in several places.
WITH encoded AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
),
places AS (
    SELECT doc_id, digits, unnest(range(length(digits) // 2)) AS n FROM encoded
),
strings AS (
    SELECT doc_id, n, substr(digits, 2 * n + 1, 400) AS string FROM places
),
counted AS (
    SELECT doc_id, n, left(string, 2) AS byte,
        length(string) = 400 AND count(*) OVER (PARTITION BY string) > 1 AS recurs
    FROM strings
),
judged AS (
    SELECT doc_id, n, byte,
        bool_or(recurs) OVER (w ROWS 199 PRECEDING) AS goes,
        bool_or(recurs) OVER (w ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM counted
    WINDOW w AS (PARTITION BY doc_id ORDER BY n)
)
SELECT
    doc_id,
    count(n) AS n_bytes,
    count(n) FILTER (goes) AS n_removed,
    count(n) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY n) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
