WITH conditions AS (
    SELECT unnest(['normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion']) AS condition
), cells AS (
    SELECT DISTINCT network, a.condition AS label, b.condition AS predicted FROM network_weights, conditions a, conditions b
)
SELECT
    network,
    label AS actual,
    predicted,
    count(scan_id) AS n,
    count(scan_id) / greatest(sum(count(scan_id)) OVER (PARTITION BY network, label), 1) AS row_share
FROM cells
LEFT JOIN (SELECT * FROM ${scan_batch_score} JOIN ${labelled_scans} USING (scan_id)) USING (network, label, predicted)
GROUP BY network, label, predicted
