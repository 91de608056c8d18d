WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON other.vec_id != anchor.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    FROM scores WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, positives.vec_id ORDER BY scores.score DESC, scores.vec_id
    )::INT AS rank,
    scores.vec_id AS negative_id, positives.score AS positive_score, scores.score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT scores.same_label
    AND 100 * scores.score BETWEEN 50 * positives.score AND 95 * positives.score
QUALIFY rank <= 3
