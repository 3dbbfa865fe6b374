SELECT * REPLACE (
    if(isfinite(age), age, NULL) AS age,
    if(isfinite(bmi), bmi, NULL) AS bmi,
    if(isfinite(length_of_stay_days), length_of_stay_days, NULL) AS length_of_stay_days,
    if(isfinite(hba1c), hba1c, NULL) AS hba1c
)
FROM (
    SELECT * REPLACE (
        try_cast(
            regexp_extract(bmi, '^[\t-\r\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1)
            AS DOUBLE
        ) AS bmi
    )
    FROM hospital_records
)
