WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reachable AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT links.other_id, reached_id FROM reachable JOIN links USING (vec_id)
), degrees AS (
    SELECT vec_id, count(*) AS degree FROM links GROUP BY vec_id
)
SELECT
    vec_id,
    coalesce(any_value(degree), 0) AS n_links,
    min(reached_id) AS component_id,
    vec_id = min(reached_id) AS kept
FROM reachable LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id
