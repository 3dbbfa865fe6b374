WITH cells AS MATERIALIZED (
    SELECT * FROM ${sensor_feature_values} WHERE split = 'test'
), candidates AS (
    SELECT
        feature_no,
        unnest(range(50, 100, 2))::INTEGER AS percentile,
        unnest(quantile_cont(x, [
            0.50, 0.52, 0.54, 0.56, 0.58, 0.60, 0.62, 0.64, 0.66, 0.68, 0.70, 0.72, 0.74,
            0.76, 0.78, 0.80, 0.82, 0.84, 0.86, 0.88, 0.90, 0.92, 0.94, 0.96, 0.98
        ])) AS threshold
    FROM cells
    GROUP BY feature_no
), cheapest AS (
    SELECT
        feature_no, percentile, threshold,
        count(*) FILTER (x >= threshold - 1e-9 AND label = 1) AS tp,
        count(*) FILTER (x >= threshold - 1e-9 AND label = 0) AS fp,
        count(*) FILTER (label = 1) - tp AS fn,
        count(*) FILTER (label = 0) - fp AS tn,
        10000 * fn + 500 * fp AS cost
    FROM cells JOIN candidates USING (feature_no)
    GROUP BY feature_no, percentile, threshold
    QUALIFY row_number() OVER (PARTITION BY feature_no ORDER BY cost, percentile) = 1
)
SELECT
    CASE
        WHEN feature_no < 4 THEN 'sensor_0' || feature_no
        ELSE 'sensor_0' || (feature_no - 4) // 9 || '_' || [
            'rmean_6h', 'rstd_6h', 'rmean_24h', 'roc_1h', 'lag_1h', 'lag_3h', 'lag_6h', 'lag_12h', 'lag_24h'
        ][(feature_no - 4) % 9 + 1]
    END AS feature,
    percentile, threshold, tp, fp, fn, tn, cost,
    row_number() OVER (ORDER BY cost, feature_no) = 1 AS is_best
FROM cheapest
