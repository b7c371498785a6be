-- Every embedding with its links at a cosine of 0.9 or more, found by comparing all pairs, and its group.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reach(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, origin FROM reach JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reach
GROUP BY vec_id
