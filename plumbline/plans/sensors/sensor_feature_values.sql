WITH hours AS (
    SELECT
        machine_id,
        ts,
        if(row_number() OVER (machine ORDER BY ts) <= floor(0.8 * count(*) OVER machine), 'train', 'test') AS split,
        machine_status AS label,
        list_value(*COLUMNS('^sensor_')) AS xs
    FROM ${sensor_window_features}
    WINDOW machine AS (PARTITION BY machine_id)
)
SELECT machine_id, ts, split, label, unnest(range(40)) AS feature_no, unnest(xs) AS x
FROM hours
