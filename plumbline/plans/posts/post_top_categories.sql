SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INTEGER AS rank,
    category,
    count(*) AS n,
    count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM social_posts UNPIVOT (category FOR column_name IN (platform, lang))
GROUP BY column_name, category
QUALIFY rank <= 10
