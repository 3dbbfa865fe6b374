SELECT
    customer_id,
    count(*) AS n_interactions,
    count(DISTINCT channel) AS n_channels,
    count(*) FILTER (intent = 'escalation') AS n_escalations,
    count(*) FILTER (intent = 'cancellation') AS n_cancellations,
    count(*) FILTER (sentiment = 'negative') / count(*) AS pct_negative,
    avg(resolved) AS pct_resolved,
    avg(response_time_min) AS avg_response_time,
    max(response_time_min) AS max_response_time,
    avg(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS avg_sentiment_score,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS span_days,
    n_escalations / n_interactions AS escalation_rate,
    n_interactions / (span_days + 1) AS interactions_per_day,
    first(churned_30d ORDER BY ts, log_id) FILTER (churned_30d IS NOT NULL) AS churned_30d
FROM ${timed_contacts}
WHERE ts IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
