WITH counted AS (
    SELECT
        post_id,
        list_transform(
            string_split('abcdefghijklmnopqrstuvwxyz ', ''), lambda symbol: len(string_split(clean_text, symbol)) - 1
        ) AS counts,
        length(regexp_replace(clean_text, '[0-9]', '', 'g')) AS n_symbols
    FROM ${post_clean_text}
)
SELECT
    post_id,
    n_symbols,
    repeat(list_transform(counts, lambda n: (n / greatest(n_symbols, 1))::FLOAT), 30)[:784] AS grid
FROM counted
