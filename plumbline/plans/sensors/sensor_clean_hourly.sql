WITH firsts AS (
    SELECT DISTINCT ON (machine_id, ts) * FROM sensor_readings WHERE ts IS NOT NULL ORDER BY reading_id
), grid AS (
    SELECT *
    FROM (
        SELECT machine_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
        FROM firsts
        GROUP BY machine_id
    )
    LEFT JOIN firsts USING (machine_id, ts)
), cells AS (
    SELECT machine_id, ts, unnest(range(4)) AS channel, unnest([sensor_00, sensor_01, sensor_02, sensor_03]) AS x
    FROM grid
), known AS (
    SELECT * FROM cells WHERE isfinite(x)
), filled AS (
    SELECT
        c.machine_id,
        c.ts,
        list(
            CASE
                WHEN p.ts < n.ts THEN p.x + (n.x - p.x) * epoch(c.ts - p.ts) / epoch(n.ts - p.ts)
                ELSE coalesce(p.x, n.x)
            END
            ORDER BY c.channel
        ) AS xs
    FROM cells c
    ASOF LEFT JOIN known p ON p.machine_id = c.machine_id AND p.channel = c.channel AND p.ts <= c.ts
    ASOF LEFT JOIN known n ON n.machine_id = c.machine_id AND n.channel = c.channel AND n.ts >= c.ts
    GROUP BY c.machine_id, c.ts
)
SELECT
    machine_id,
    ts,
    xs[1] AS sensor_00,
    xs[2] AS sensor_01,
    xs[3] AS sensor_02,
    xs[4] AS sensor_03,
    coalesce(
        last_value(if(machine_status IN (0, 1), machine_status, NULL) IGNORE NULLS)
            OVER (PARTITION BY machine_id ORDER BY ts),
        0
    ) AS machine_status,
    reading_id IS NULL AS is_gap
FROM grid JOIN filled USING (machine_id, ts)
WHERE list_count(xs) = 4
