WITH judged AS MATERIALIZED (
    SELECT *, ['normal', 'pneumonia', 'covid19', 'tuberculosis', 'effusion'] AS conditions
    FROM ${scan_batch_score} JOIN ${labelled_scans} USING (scan_id)
), classes AS (
    SELECT
        network,
        item,
        count(*) FILTER (label = item) AS support,
        coalesce(avg((label = item)::INTEGER) FILTER (predicted = item), 0) AS p,
        coalesce(avg((predicted = item)::INTEGER) FILTER (label = item), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM (SELECT network, label, predicted, unnest(conditions) AS item FROM judged)
    WHERE item IN (label, predicted)
    GROUP BY network, item
), items AS (
    SELECT * FROM classes
    UNION ALL
    SELECT network, 'macro', sum(support), avg(p), avg(r), avg(f1) FROM classes GROUP BY network
    UNION ALL
    SELECT
        network, 'weighted', sum(support),
        sum(p * support) / sum(support), sum(r * support) / sum(support), sum(f1 * support) / sum(support)
    FROM classes
    GROUP BY network
), overall AS (
    SELECT
        network,
        avg((label = predicted)::INTEGER) AS accuracy,
        avg(-ln(probabilities[list_position(conditions, label)] + 1e-9)) AS log_loss
    FROM judged
    GROUP BY network
)
SELECT network, item, support::BIGINT AS support, p AS "precision", r AS recall, f1, accuracy, log_loss
FROM items JOIN overall USING (network)
