WITH inputs AS MATERIALIZED (
    SELECT DISTINCT scan_id, list_transform(pixels, lambda pixel: pixel / 255) AS x
    FROM xray_scans
    WHERE len(pixels) = 256 AND len(list_filter(pixels, lambda pixel: pixel BETWEEN 0 AND 255)) = 256
), first_layer AS (
    SELECT network, scan_id, list(greatest(0, bias + list_dot_product(weights, x)) ORDER BY unit_no) AS x
    FROM inputs, network_weights
    WHERE layer_no = 1
    GROUP BY network, scan_id
)
SELECT network, scan_id, list(greatest(0, bias + list_dot_product(weights, x)) ORDER BY unit_no) AS hidden
FROM first_layer JOIN network_weights USING (network)
WHERE layer_no = 2
GROUP BY network, scan_id
