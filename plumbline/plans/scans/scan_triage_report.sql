WITH routed AS (
    SELECT *, CASE WHEN confidence >= 0.85 THEN 'auto' WHEN confidence >= 0.5 THEN 'review' ELSE 'rescan' END AS plain
    FROM (SELECT * FROM (SELECT DISTINCT network FROM network_weights), (SELECT DISTINCT scan_id FROM xray_scans))
    LEFT JOIN ${scan_batch_score} USING (network, scan_id)
)
SELECT
    network, scan_id, predicted, confidence,
    if(predicted IN ('covid19', 'tuberculosis'), 'review', plain) AS tier,
    tier != plain AS overridden
FROM routed
