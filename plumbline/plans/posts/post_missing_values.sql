SELECT
    column_name,
    CASE WHEN column_name = 'post_id' THEN 'bigint' WHEN column_name IN ('text', 'platform', 'lang') THEN 'string' ELSE 'int' END
        AS data_type,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_missing,
    round_even(10000 * n_missing / n_rows, 0) / 100 AS pct_missing
FROM (SELECT COLUMNS(*)::VARCHAR FROM social_posts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
