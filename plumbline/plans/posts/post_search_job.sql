WITH corpus AS MATERIALIZED ${post_clean_text},
vectors AS MATERIALIZED ${unit_vectors},
hits AS (
    SELECT 'keyword' AS method, * FROM ${post_keyword_search}
    UNION ALL
    SELECT
        'semantic',
        q.id,
        row_number() OVER (PARTITION BY q.id ORDER BY round(list_dot_product(q.v, p.v), 9) DESC, p.id)::INTEGER AS rank,
        p.id,
        list_dot_product(q.v, p.v) AS similarity
    FROM vectors q, vectors p
    WHERE q.is_query AND NOT p.is_query AND p.id IN (SELECT post_id FROM corpus)
    QUALIFY rank <= 5 AND similarity >= 0
)
SELECT
    query_id, method, rank, post_id, clean_text, similarity,
    avg(similarity) OVER (PARTITION BY query_id, method) AS mean_similarity,
    count(*) OVER (PARTITION BY query_id, post_id) = 2 AS in_both
FROM hits JOIN corpus USING (post_id)
