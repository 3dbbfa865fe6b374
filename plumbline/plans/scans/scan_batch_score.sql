WITH outputs AS (
    SELECT network, scan_id, unit_no, bias + list_dot_product(weights, hidden) AS z
    FROM ${scan_hidden_features} JOIN network_weights USING (network)
    WHERE layer_no = 3
), raised AS (
    SELECT *, exp(z - max(z) OVER (PARTITION BY network, scan_id)) AS e FROM outputs
), chances AS (
    SELECT *, e / sum(e) OVER (PARTITION BY network, scan_id) AS p FROM raised
)
SELECT
    network,
    scan_id,
    list(p ORDER BY unit_no) AS probabilities,
    ['normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion'][first(unit_no ORDER BY p DESC, unit_no) + 1]
        AS predicted,
    max(p) AS confidence
FROM chances
GROUP BY network, scan_id
