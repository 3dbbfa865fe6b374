SELECT
    network,
    tier,
    count(scan_id) AS n_scans,
    count(scan_id) / greatest(sum(count(scan_id)) OVER (PARTITION BY network), 1) AS share,
    count(*) FILTER (label != 'normal') AS n_diseased,
    count(*) FILTER (label != 'normal' AND predicted = 'normal') AS n_missed,
    n_missed / greatest(n_diseased, 1) AS miss_rate
FROM (SELECT DISTINCT network, unnest(['auto', 'review', 'rescan']) AS tier FROM network_weights)
LEFT JOIN (SELECT * FROM ${scan_triage_report} JOIN ${labelled_scans} USING (scan_id)) USING (network, tier)
GROUP BY network, tier
