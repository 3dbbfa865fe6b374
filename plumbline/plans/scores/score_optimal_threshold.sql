WITH grid AS (
    SELECT 'readmission' AS preset, step, (5 + step) / 100 AS threshold, 10 AS miss, 1 AS false_alarm
    FROM range(91) steps(step)
    UNION ALL
    SELECT 'churn', step, (299 + 98 * step) / 29900, 500, 50
    FROM range(300) steps(step)
), swept AS (
    SELECT
        model_name, preset, step::INTEGER AS step, threshold,
        count(*) FILTER (label = 1 AND score < threshold) AS fn,
        count(*) FILTER (label = 0 AND score >= threshold) AS fp,
        miss * fn + false_alarm * fp AS cost,
        miss * count(*) FILTER (label = 1 AND score < 0.5)
            + false_alarm * count(*) FILTER (label = 0 AND score >= 0.5) AS at_half
    FROM ${cases_with_outcome}, grid
    GROUP BY model_name, preset, step, threshold, miss, false_alarm
)
SELECT
    model_name, preset, step, threshold, fn, fp, cost,
    at_half - cost AS saving,
    100 * (at_half - cost) / greatest(at_half, 1) AS saving_pct,
    row_number() OVER (PARTITION BY model_name, preset ORDER BY cost, step) = 1 AS is_best
FROM swept
