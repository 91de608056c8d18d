WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts),
lengths AS (
    SELECT doc_id, 100 - 50 + (50 * sum(tf) * n_documents) // n_terms AS m
    FROM counts, corpus
    GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus
    GROUP BY term, n_documents
),
scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item)
    JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
