WITH documents AS MATERIALIZED (
    SELECT false AS is_query, post_id AS id, clean_text AS text FROM ${post_clean_text}
    UNION ALL
    SELECT true, query_id, lower(replace(coalesce(query_text, ''), 'İ', 'i' || chr(775))) FROM search_queries
), tokens AS (
    SELECT is_query, id, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM (SELECT *, regexp_extract_all(text, '[\pL\pN_]{2,}') AS words FROM documents)
), counts AS MATERIALIZED (
    SELECT is_query, id, term, count(*) AS n
    FROM (SELECT is_query, id, unnest([word, word || ' ' || next_word]) AS term FROM tokens)
    WHERE term IS NOT NULL
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM counts
    GROUP BY term
    ORDER BY sum(n) DESC, term
    LIMIT 10000
), weights AS MATERIALIZED (
    SELECT is_query, id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY is_query, id)) AS weight
    FROM counts JOIN vocabulary USING (term)
), shared AS (
    SELECT q.id AS query_id, p.id AS post_id, sum(q.weight * p.weight) AS cosine
    FROM weights q JOIN weights p ON q.term = p.term AND q.is_query AND NOT p.is_query
    GROUP BY ALL
), everything AS (
    SELECT q.id AS query_id, p.id AS post_id FROM documents q, documents p WHERE q.is_query AND NOT p.is_query
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY round(coalesce(cosine, 0), 9) DESC, post_id)::INTEGER AS rank,
    post_id,
    coalesce(cosine, 0) AS similarity
FROM everything LEFT JOIN shared USING (query_id, post_id)
QUALIFY rank <= 5
