WITH ranked AS (
    SELECT
        model_name,
        label,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS middle_rank,
        avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM ${cases_with_outcome}
), models AS (
    SELECT
        model_name,
        count(*) AS n,
        sum(label)::BIGINT AS n_positive,
        (sum(middle_rank * label) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n - n_positive), 0) AS auc,
        avg(precision_here) FILTER (label = 1) AS average_precision
    FROM ranked
    GROUP BY model_name
)
SELECT *, row_number() OVER (ORDER BY round(auc, 9) DESC NULLS LAST, model_name)::INTEGER AS rank
FROM models
