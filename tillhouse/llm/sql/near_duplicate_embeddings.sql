-- The groups that the cosines of all pairs of vectors give.
WITH RECURSIVE directed AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
alike AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM directed a
    JOIN directed b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, alike.other FROM reached JOIN alike ON alike.vec_id = reached.other
)
SELECT
    vec_id,
    count(alike.other) AS n_links,
    min(reached.other) AS component_id,
    vec_id = min(reached.other) AS kept
FROM reached
LEFT JOIN alike USING (vec_id, other)
GROUP BY vec_id
