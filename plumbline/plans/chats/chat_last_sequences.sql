WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY customer_id, ts, log_id) AS place
    FROM ${timed_contacts}
    WHERE ts IS NOT NULL AND customer_id IS NOT NULL
), coded AS (
    SELECT *, dense_rank() OVER (ORDER BY intent_seen) - 1 AS i, dense_rank() OVER (ORDER BY channel_seen) - 1 AS j
    FROM (
        SELECT
            *,
            min(place) OVER (PARTITION BY intent) AS intent_seen,
            min(place) OVER (PARTITION BY channel) AS channel_seen
        FROM placed
    )
), encoded AS (
    SELECT
        customer_id, place, churned_30d,
        [
            (i + 1) / (max(i) OVER () + 1),
            CASE sentiment WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 ELSE 0.5 END,
            j / greatest(max(j) OVER (), 1),
            coalesce(resolved, 0),
            least(coalesce(response_time_min, 10) / 60, 1)
        ]::DOUBLE[] AS step
    FROM coded
)
SELECT
    customer_id,
    (repeat([[0, 0, 0, 0, 0]::DOUBLE[]], 10) || list(step ORDER BY place))[-10:] AS contacts,
    least(count(*), 10)::INTEGER AS n_used,
    first(churned_30d ORDER BY place) FILTER (churned_30d IS NOT NULL) AS label
FROM encoded
GROUP BY customer_id
