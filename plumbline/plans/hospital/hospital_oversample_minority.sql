WITH clean AS ${hospital_clean_table}
SELECT
    record_id,
    unnest(range(if(readmitted_30d = 1, extra, 0) + 1))::INTEGER AS copy_no,
    age, bmi, length_of_stay_days, num_prev_admissions, hba1c, gender, readmitted_30d
FROM (
    SELECT *, greatest(1, sum(1 - readmitted_30d) OVER () // nullif(sum(readmitted_30d) OVER (), 0) - 1)::BIGINT AS extra
    FROM clean
)
