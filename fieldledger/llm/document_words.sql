-- One row for each word of each document, with its position from 1 and the number of words in all.
SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS n, unnest(words) AS word
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
