WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
starts AS (
    SELECT is_item, id, unnest(range(len(words))) AS start, len(words) AS n_words,
        unnest(list_transform(range(len(words)), lambda i: words[i + 1:i + 10])) AS run
    FROM texts
),
windows AS (SELECT id, run FROM starts WHERE is_item AND len(run) = least(10, n_words)),
occurrences AS (
    SELECT document.id AS doc_id, windows.id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM (FROM starts WHERE NOT is_item) AS document
    JOIN (SELECT DISTINCT len(run) AS size FROM windows) ON size <= len(document.run)
    JOIN windows ON windows.run = document.run[:size]
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM occurrences
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id
WHERE NOT is_item
