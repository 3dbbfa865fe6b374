SELECT DISTINCT
    model_name,
    score AS threshold,
    sum(label) OVER reached::BIGINT AS tp,
    sum(1 - label) OVER reached::BIGINT AS fp,
    sum(label) OVER reached / nullif(sum(label) OVER model, 0) AS tpr,
    sum(1 - label) OVER reached / nullif(sum(1 - label) OVER model, 0) AS fpr,
    sum(label) OVER reached / count(*) OVER reached AS "precision"
FROM ${cases_with_outcome}
WINDOW model AS (PARTITION BY model_name), reached AS (PARTITION BY model_name ORDER BY score DESC)
