SELECT model_name, case_id, score, coalesce(threshold, 0.5) AS threshold
FROM scored_cases
LEFT JOIN (SELECT * FROM ${score_optimal_threshold} WHERE preset = 'churn' AND is_best) USING (model_name)
WHERE isfinite(score) AND score BETWEEN 0 AND 1
