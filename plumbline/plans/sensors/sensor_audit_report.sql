WITH gaps AS (
    SELECT machine_id, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY machine_id ORDER BY ts))) / 1e6 AS gap
    FROM sensor_readings
    WHERE ts IS NOT NULL
    QUALIFY gap IS NOT NULL
), usual AS (
    SELECT DISTINCT ON (machine_id) machine_id, gap AS usual_gap
    FROM gaps
    GROUP BY machine_id, gap
    ORDER BY count(*) DESC, gap
), intervals AS (
    SELECT machine_id, usual_gap, min(gap) AS min_gap, max(gap) AS max_gap, count(*) FILTER (gap != usual_gap) AS unlike
    FROM gaps JOIN usual USING (machine_id)
    GROUP BY machine_id, usual_gap
)
SELECT
    machine_id,
    count(*) AS n_rows,
    count(*) - count(ts) AS n_missing_ts,
    count(ts) - count(DISTINCT ts) AS n_repeated_ts,
    [
        count(*) FILTER (isfinite(sensor_00) IS NOT TRUE),
        count(*) FILTER (isfinite(sensor_01) IS NOT TRUE),
        count(*) FILTER (isfinite(sensor_02) IS NOT TRUE),
        count(*) FILTER (isfinite(sensor_03) IS NOT TRUE)
    ] AS missing_values,
    usual_gap,
    min_gap,
    max_gap,
    coalesce(unlike, 0) AS n_irregular,
    list_filter([
        CASE WHEN stddev_samp(if(isfinite(sensor_00), sensor_00, NULL)) < 0.01 THEN 'sensor_00' END,
        CASE WHEN stddev_samp(if(isfinite(sensor_01), sensor_01, NULL)) < 0.01 THEN 'sensor_01' END,
        CASE WHEN stddev_samp(if(isfinite(sensor_02), sensor_02, NULL)) < 0.01 THEN 'sensor_02' END,
        CASE WHEN stddev_samp(if(isfinite(sensor_03), sensor_03, NULL)) < 0.01 THEN 'sensor_03' END
    ], lambda channel: channel IS NOT NULL) AS flat_channels,
    count(*) FILTER (machine_status = 0) AS n_normal,
    count(*) FILTER (machine_status = 1) AS n_failing,
    n_rows - n_normal - n_failing AS n_unlabelled
FROM sensor_readings LEFT JOIN intervals USING (machine_id)
GROUP BY machine_id, usual_gap, min_gap, max_gap, unlike
