WITH usable AS (
    SELECT vec_id, embedding::double[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        sqrt(list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(query.vector, other.vector)]))
            AS score
    FROM usable AS query
    JOIN usable AS other ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::int AS rank,
    vec_id, score
FROM pairs
QUALIFY rank <= 10
