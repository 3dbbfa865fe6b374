SELECT
    machine_id, ts, sensor_00, sensor_01, sensor_02, sensor_03,
    avg(sensor_00) OVER short AS sensor_00_rmean_6h,
    coalesce(list_stddev_samp(list(sensor_00) OVER short), 0) AS sensor_00_rstd_6h,
    avg(sensor_00) OVER long AS sensor_00_rmean_24h,
    sensor_00 - lag(sensor_00, 1, sensor_00) OVER series AS sensor_00_roc_1h,
    first(sensor_00) OVER (series ROWS 1 PRECEDING) AS sensor_00_lag_1h,
    first(sensor_00) OVER (series ROWS 3 PRECEDING) AS sensor_00_lag_3h,
    first(sensor_00) OVER (series ROWS 6 PRECEDING) AS sensor_00_lag_6h,
    first(sensor_00) OVER (series ROWS 12 PRECEDING) AS sensor_00_lag_12h,
    first(sensor_00) OVER (series ROWS 24 PRECEDING) AS sensor_00_lag_24h,
    avg(sensor_01) OVER short AS sensor_01_rmean_6h,
    coalesce(list_stddev_samp(list(sensor_01) OVER short), 0) AS sensor_01_rstd_6h,
    avg(sensor_01) OVER long AS sensor_01_rmean_24h,
    sensor_01 - lag(sensor_01, 1, sensor_01) OVER series AS sensor_01_roc_1h,
    first(sensor_01) OVER (series ROWS 1 PRECEDING) AS sensor_01_lag_1h,
    first(sensor_01) OVER (series ROWS 3 PRECEDING) AS sensor_01_lag_3h,
    first(sensor_01) OVER (series ROWS 6 PRECEDING) AS sensor_01_lag_6h,
    first(sensor_01) OVER (series ROWS 12 PRECEDING) AS sensor_01_lag_12h,
    first(sensor_01) OVER (series ROWS 24 PRECEDING) AS sensor_01_lag_24h,
    avg(sensor_02) OVER short AS sensor_02_rmean_6h,
    coalesce(list_stddev_samp(list(sensor_02) OVER short), 0) AS sensor_02_rstd_6h,
    avg(sensor_02) OVER long AS sensor_02_rmean_24h,
    sensor_02 - lag(sensor_02, 1, sensor_02) OVER series AS sensor_02_roc_1h,
    first(sensor_02) OVER (series ROWS 1 PRECEDING) AS sensor_02_lag_1h,
    first(sensor_02) OVER (series ROWS 3 PRECEDING) AS sensor_02_lag_3h,
    first(sensor_02) OVER (series ROWS 6 PRECEDING) AS sensor_02_lag_6h,
    first(sensor_02) OVER (series ROWS 12 PRECEDING) AS sensor_02_lag_12h,
    first(sensor_02) OVER (series ROWS 24 PRECEDING) AS sensor_02_lag_24h,
    avg(sensor_03) OVER short AS sensor_03_rmean_6h,
    coalesce(list_stddev_samp(list(sensor_03) OVER short), 0) AS sensor_03_rstd_6h,
    avg(sensor_03) OVER long AS sensor_03_rmean_24h,
    sensor_03 - lag(sensor_03, 1, sensor_03) OVER series AS sensor_03_roc_1h,
    first(sensor_03) OVER (series ROWS 1 PRECEDING) AS sensor_03_lag_1h,
    first(sensor_03) OVER (series ROWS 3 PRECEDING) AS sensor_03_lag_3h,
    first(sensor_03) OVER (series ROWS 6 PRECEDING) AS sensor_03_lag_6h,
    first(sensor_03) OVER (series ROWS 12 PRECEDING) AS sensor_03_lag_12h,
    first(sensor_03) OVER (series ROWS 24 PRECEDING) AS sensor_03_lag_24h,
    machine_status
FROM ${sensor_clean_hourly}
WINDOW
    series AS (PARTITION BY machine_id ORDER BY ts),
    short AS (series ROWS 5 PRECEDING),
    long AS (series ROWS 23 PRECEDING)
QUALIFY count(*) OVER (PARTITION BY machine_id) > 24
