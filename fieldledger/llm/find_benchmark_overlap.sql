-- How many words of each document lie in 13 consecutive words of a benchmark item, or in a whole shorter item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
),
docs AS (SELECT doc_id, words FROM split WHERE doc_id IS NOT NULL),
items AS (SELECT item_id, words, least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND width > 0),
windows AS (
    SELECT item_id, width, array_to_string(words[n:n + width - 1], ' ') AS passage
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS starts(n)
),
runs AS (
    SELECT doc_id, n, string_agg(word, ' ')
        OVER (PARTITION BY doc_id, width ORDER BY n ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS n, unnest(words) AS word FROM docs),
        (SELECT DISTINCT width FROM items)
),
hits AS (
    SELECT doc_id, item_id::text AS item, unnest(range(n, n + width)) AS place FROM runs JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
