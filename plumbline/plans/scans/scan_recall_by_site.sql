SELECT
    *,
    row_number() OVER (PARTITION BY network, hospital ORDER BY recall, label)::INTEGER AS weakness_rank,
    row_number() OVER (PARTITION BY hospital, label ORDER BY recall DESC, network)::INTEGER AS network_rank
FROM (
    SELECT
        network, hospital, label,
        count(*) AS support, count(*) FILTER (predicted = label) AS n_correct, n_correct / support AS recall
    FROM ${scan_batch_score} JOIN ${labelled_scans} USING (scan_id)
    GROUP BY network, hospital, label
)
