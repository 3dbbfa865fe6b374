SELECT DISTINCT scan_id, coalesce(hospital, 'unknown') AS hospital, label
FROM xray_scans
WHERE label IN ('normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion')
