WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), numbered AS (
    SELECT row_number() OVER () AS text_number, * FROM worded
), single_words AS (
    SELECT text_number, doc_id, item_id, is_document, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM single_words
), item_windows AS (
    SELECT item_id, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM runs
    WHERE NOT is_document AND len(run) = least(n_words, 13)
), document_windows AS (
    SELECT doc_id, place, array_to_string(run[1:size], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(run)
    WHERE is_document
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM document_windows JOIN item_windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(totals.n_hit, 0) AS n_hit,
    coalesce(totals.n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
WHERE is_document
