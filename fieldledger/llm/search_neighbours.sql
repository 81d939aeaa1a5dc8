-- The 20 largest inner products of every twentieth vector.
WITH usable AS (
    SELECT vec_id, embedding::double[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
products AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_reduce([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)], lambda a, b: a + b) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
FROM products QUALIFY rank <= 20
