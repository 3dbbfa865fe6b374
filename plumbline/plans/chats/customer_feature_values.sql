SELECT
    customer_id,
    churned_30d AS label,
    unnest([
        'churned_30d', 'n_interactions', 'pct_negative', 'n_escalations',
        'avg_response_time', 'pct_resolved', 'avg_sentiment_score'
    ]) AS feature,
    unnest([
        churned_30d, n_interactions, pct_negative, n_escalations, avg_response_time, pct_resolved, avg_sentiment_score
    ]) AS x
FROM ${chat_customer_features}
