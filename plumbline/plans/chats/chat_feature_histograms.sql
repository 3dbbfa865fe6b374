WITH cells AS (
    SELECT * FROM ${customer_feature_values} WHERE label IN (0, 1) AND feature != 'churned_30d' AND x IS NOT NULL
), ranges AS (
    SELECT
        feature, label, count(*) AS size,
        if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM cells
    GROUP BY feature, label
), binned AS (
    SELECT feature, label, x, least(24, floor(25 * (x - lo) / (hi - lo) + 1e-9)) AS bin
    FROM cells JOIN ranges USING (feature, label)
)
SELECT
    feature, label, bin::INTEGER AS bin, lo AS range_start, (hi - lo) / 25 AS bin_width,
    count(x) AS n, count(x) / bin_width / size AS density
FROM (SELECT *, unnest(range(25)) AS bin FROM ranges) LEFT JOIN binned USING (feature, label, bin)
GROUP BY feature, label, bin, lo, hi, size
