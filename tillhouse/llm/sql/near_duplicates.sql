-- The groups that comparing the five-word shingles of all pairs of documents gives.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id, if(len(words) > 0, list_distinct([
        array_to_string(words[n:n + 4], ' ') FOR n IN generate_series(1, greatest(len(words) - 4, 1))
    ]), []) AS shingles
    FROM split
),
entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
),
alike AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a
    JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, alike.other FROM reached JOIN alike ON alike.doc_id = reached.other
)
SELECT
    doc_id,
    any_value(len(shingles)) AS n_shingles,
    min(other) AS component_id,
    doc_id = min(other) AS kept
FROM shingled
JOIN reached USING (doc_id)
GROUP BY doc_id
