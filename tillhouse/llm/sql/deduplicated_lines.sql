-- Each text without the lines that lie in a three-line window which also begins earlier.
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS own FROM documents
),
numbered AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS n FROM split
),
runs AS (
    SELECT doc_id, n, line || chr(10) || lead(line, 1) OVER w || chr(10) || lead(line, 2) OVER w AS run
    FROM numbered
    WINDOW w AS (PARTITION BY doc_id ORDER BY n)
),
later_runs AS (
    SELECT doc_id, n
    FROM runs
    WHERE regexp_matches(run, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, n) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest([n, n + 1, n + 2]) AS n, true AS goes FROM later_runs
)
SELECT
    doc_id,
    count(n) AS n_lines,
    count(goes) AS n_removed_lines,
    coalesce(
        string_agg(line, chr(10) ORDER BY n) FILTER (goes IS NULL), if(count(n) > 0, '', NULL)
    ) AS text
FROM split
LEFT JOIN numbered USING (doc_id)
LEFT JOIN covered USING (doc_id, n)
GROUP BY doc_id
