WITH scans AS (
    SELECT DISTINCT scan_id, hospital, image_quality, label AS actual
    FROM xray_scans
    WHERE label IN ('normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion')
), grouped AS (
    SELECT unnest(['hospital', 'image_quality']) AS dimension, unnest([hospital, image_quality]) AS member, actual
    FROM scans
)
SELECT
    dimension,
    coalesce(member, 'unknown') AS subgroup,
    label,
    count(*) FILTER (actual = label) AS n,
    n / count(*) AS share,
    (SELECT avg((actual = label)::INTEGER) FROM scans) AS overall_share
FROM (SELECT *, unnest(['normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion']) AS label FROM grouped)
GROUP BY dimension, subgroup, label
