WITH cases AS ${cases_with_outcome},
predictions AS (
    SELECT model_name, 'model' AS predictor, score, label FROM cases
    UNION ALL
    SELECT model_name, 'always_0', 0, label FROM cases
), counts AS (
    SELECT
        model_name,
        predictor,
        count(*) FILTER (score >= 0.5 AND label = 1) AS tp,
        count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
        count(*) FILTER (score < 0.5 AND label = 1) AS fn,
        count(*) FILTER (score < 0.5 AND label = 0) AS tn,
        avg(-ln(CASE label WHEN 1 THEN score ELSE 1 - score END + 1e-9)) AS log_loss
    FROM predictions
    GROUP BY model_name, predictor
)
SELECT
    model_name, predictor, tp, fp, fn, tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    log_loss,
    10000 * fn + 500 * fp AS cost_failure,
    10 * fn + fp AS cost_readmission,
    500 * fn + 50 * fp AS cost_churn
FROM counts
