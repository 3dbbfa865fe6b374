WITH counts AS (
    SELECT
        model_name,
        coalesce(segment, 'unknown') AS segment,
        count(*) FILTER (score >= 0.5 AND label = 1)::HUGEINT AS tp,
        count(*) FILTER (score >= 0.5) AS alarms,
        count(*) FILTER (label = 1) AS positives
    FROM ${cases_with_outcome}
    GROUP BY 1, 2
)
SELECT
    model_name,
    segment,
    if(tp = 0, 0, tp / alarms) AS "precision",
    if(tp = 0, 0, tp / positives) AS recall,
    if(tp = 0, 0, 20000 * tp * alarms * 1000000000 // (positives * (tp * 1000000000 + alarms)))::BIGINT AS flagged,
    if(tp = 0, 0, 20000 * tp // positives)::BIGINT AS caught,
    20000 - caught AS missed,
    flagged - caught AS false_alarms,
    flagged * 2 / 60 AS review_hours,
    greatest(1, flagged // 240) AS reviewers
FROM counts
