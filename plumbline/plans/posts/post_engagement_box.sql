WITH boxed AS (
    SELECT
        label,
        engagement::DOUBLE AS x,
        quantile_cont(engagement, 0.25) OVER labelled AS q1,
        quantile_cont(engagement, 0.5) OVER labelled AS q2,
        quantile_cont(engagement, 0.75) OVER labelled AS q3
    FROM social_posts
    WHERE label IS NOT NULL AND engagement IS NOT NULL
    WINDOW labelled AS (PARTITION BY label)
), whiskered AS (
    SELECT
        *,
        least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) OVER (PARTITION BY label)) AS whisker_low,
        greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) OVER (PARTITION BY label)) AS whisker_high
    FROM boxed
)
SELECT
    label, count(*) AS n, q1, q2, q3, whisker_low, whisker_high,
    count(*) FILTER (x < whisker_low) AS n_low_outliers,
    count(*) FILTER (x > whisker_high) AS n_high_outliers
FROM whiskered
GROUP BY ALL
