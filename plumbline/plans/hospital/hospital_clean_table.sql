WITH plausible AS (
    SELECT DISTINCT * REPLACE (
        if(age BETWEEN 0 AND 120, age, NULL) AS age,
        if(bmi BETWEEN 10 AND 60, bmi, NULL) AS bmi,
        if(length_of_stay_days BETWEEN 0 AND 60, length_of_stay_days, NULL) AS length_of_stay_days
    )
    FROM ${parsed_records}
)
SELECT
    record_id,
    patient_id,
    admission_date,
    coalesce(department, (
        SELECT department FROM plausible GROUP BY 1 ORDER BY count(department) DESC, 1 LIMIT 1
    )) AS department,
    coalesce(insurance_type, (
        SELECT insurance_type FROM plausible GROUP BY 1 ORDER BY count(insurance_type) DESC, 1 LIMIT 1
    )) AS insurance_type,
    coalesce(age, median(age) OVER ()) AS age,
    coalesce(bmi, median(bmi) OVER ()) AS bmi,
    coalesce(length_of_stay_days, median(length_of_stay_days) OVER ()) AS length_of_stay_days,
    coalesce(num_prev_admissions, median(num_prev_admissions) OVER ()) AS num_prev_admissions,
    coalesce(hba1c, median(hba1c) OVER ()) AS hba1c,
    CASE
        WHEN regexp_matches(gender, '^[\t-\r\x{85}\pZ]*[Mm]') THEN 0
        WHEN regexp_matches(gender, '^[\t-\r\x{85}\pZ]*[Ff]') THEN 1
        ELSE -1
    END AS gender,
    readmitted_30d
FROM plausible
QUALIFY readmitted_30d IN (0, 1)
