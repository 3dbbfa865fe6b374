WITH posts AS MATERIALIZED (
    SELECT post_id, label IN (0, 1) AS trains, list_filter(string_split(clean_text, ' '), lambda w: length(w) > 1) AS words
    FROM ${post_clean_text}
), tokens AS (
    SELECT post_id, trains, unnest(words) AS word, unnest(words[2:]) AS next_word FROM posts
), counts AS MATERIALIZED (
    SELECT post_id, trains, term, count(*) AS n
    FROM (SELECT post_id, trains, unnest([word, word || ' ' || next_word]) AS term FROM tokens)
    WHERE term IS NOT NULL
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM posts WHERE trains)) / (1 + count(*))) + 1 AS idf
    FROM counts
    WHERE trains
    GROUP BY term
    ORDER BY sum(n) DESC, term
    LIMIT 10000
)
SELECT post_id, term, n, (1 + ln(n)) * idf / sqrt(sum(pow((1 + ln(n)) * idf, 2)) OVER (PARTITION BY post_id)) AS weight
FROM counts JOIN vocabulary USING (term)
