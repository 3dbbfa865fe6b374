WITH cells AS (
    SELECT
        record_id,
        unnest(['age', 'bmi', 'length_of_stay_days', 'num_prev_admissions', 'hba1c', 'readmitted_30d']) AS column_name,
        unnest([age, bmi, length_of_stay_days, num_prev_admissions, hba1c, readmitted_30d]) AS x,
        unnest([0, 10, 0]) AS lowest,
        unnest([120, 60, 60]) AS highest
    FROM ${parsed_records}
), offending AS (
    SELECT column_name, list(x ORDER BY first_seen)[:8] AS offenders
    FROM (SELECT column_name, x, min(record_id) AS first_seen FROM cells WHERE x < lowest OR x > highest GROUP BY ALL)
    GROUP BY column_name
)
SELECT
    column_name,
    count(x) AS n,
    avg(x) AS mean,
    stddev_samp(x) AS std,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS q2,
    quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value,
    coalesce(any_value(offenders), []) AS offenders
FROM cells LEFT JOIN offending USING (column_name)
GROUP BY column_name
