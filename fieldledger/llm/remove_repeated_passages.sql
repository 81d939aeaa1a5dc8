-- What is left of each document without the windows of 13 words that an earlier document has.
WITH placed AS MATERIALIZED @document_words,
passages AS (
    SELECT doc_id, n,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM placed QUALIFY n + 12 <= n_words
),
windows AS (SELECT doc_id, n, min(doc_id) OVER (PARTITION BY passage) AS first_doc FROM passages),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(n, n + 12)) AS n, true AS goes FROM windows WHERE first_doc < doc_id
)
SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (goes IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, n)
GROUP BY doc_id
