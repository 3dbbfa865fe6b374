WITH vectors AS MATERIALIZED ${unit_vectors}
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, post_id)::INTEGER AS rank,
    post_id,
    similarity
FROM (
    SELECT q.id AS query_id, p.id AS post_id, list_dot_product(q.v, p.v) AS similarity
    FROM vectors q, vectors p
    WHERE q.is_query AND NOT p.is_query
)
QUALIFY rank <= 5 AND similarity >= 0.75
