WITH counts AS (
    SELECT label_column, class_value, count(*) AS n
    FROM social_posts UNPIVOT (class_value FOR label_column IN (hate_speech, spam, label))
    GROUP BY ALL
)
SELECT
    *,
    n / (SELECT count(*) FROM social_posts) AS share,
    max(n) OVER labels / min(n) OVER labels AS imbalance_ratio,
    sum(n) OVER labels / (count(*) OVER labels * n) AS class_weight
FROM counts
WINDOW labels AS (PARTITION BY label_column)
