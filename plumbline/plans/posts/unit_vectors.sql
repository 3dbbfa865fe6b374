SELECT is_query, id, list_transform(v, lambda x: if(length = 0, 0, x / length)) AS v
FROM (
    SELECT is_query, id, embedding::DOUBLE[] AS v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS length
    FROM (
        SELECT DISTINCT false AS is_query, post_id AS id, embedding FROM post_vectors
        UNION ALL
        SELECT true, query_id, embedding FROM search_queries
    )
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
