SELECT *
FROM (
    SELECT
        model_name,
        threshold,
        count(*) AS n_scored,
        count(*) FILTER (score >= threshold) AS n_contact,
        n_contact / n_scored AS contact_share
    FROM ${cases_with_threshold}
    GROUP BY model_name, threshold
)
JOIN (
    SELECT
        model_name,
        count(*) FILTER (tier = 'Low') AS top_low,
        count(*) FILTER (tier = 'Medium') AS top_medium,
        count(*) FILTER (tier = 'High') AS top_high
    FROM ${score_risk_list}
    GROUP BY model_name
) USING (model_name)
