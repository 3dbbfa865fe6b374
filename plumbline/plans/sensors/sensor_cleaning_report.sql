WITH judged AS (
    SELECT
        *,
        CASE
            WHEN ts IS NULL THEN 'untimed'
            WHEN row_number() OVER (PARTITION BY machine_id, ts ORDER BY reading_id) > 1 THEN 'repeated'
            WHEN (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY machine_id))) % 3600000000 != 0 THEN 'off_grid'
            ELSE 'kept'
        END AS fate
    FROM sensor_readings
)
SELECT
    machine_id,
    count(*) AS n_rows,
    count(*) FILTER (fate = 'untimed') AS n_untimed,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'off_grid') AS n_off_grid,
    count(*) FILTER (fate = 'kept') AS n_kept,
    list_filter([
        CASE WHEN count(*) FILTER (fate = 'kept' AND isfinite(sensor_00)) = 0 THEN 'sensor_00' END,
        CASE WHEN count(*) FILTER (fate = 'kept' AND isfinite(sensor_01)) = 0 THEN 'sensor_01' END,
        CASE WHEN count(*) FILTER (fate = 'kept' AND isfinite(sensor_02)) = 0 THEN 'sensor_02' END,
        CASE WHEN count(*) FILTER (fate = 'kept' AND isfinite(sensor_03)) = 0 THEN 'sensor_03' END
    ], lambda channel: channel IS NOT NULL) AS dead_channels,
    machine_id NOT IN (SELECT machine_id FROM ${sensor_clean_hourly}) AS set_aside
FROM judged
GROUP BY machine_id
