WITH curve AS ${score_fleet_cost_curve}
SELECT
    model_name,
    a.threshold_pct AS cheapest_pct, a.daily_cost AS cheapest_cost, a.f1 AS cheapest_f1,
    b.threshold_pct AS best_f1_pct, b.daily_cost AS best_f1_cost, b.f1 AS best_f1,
    b.daily_cost - a.daily_cost AS daily_gap,
    365 * (b.daily_cost - a.daily_cost) AS yearly_gap
FROM (SELECT DISTINCT ON (model_name) * FROM curve ORDER BY daily_cost, threshold_pct) a
JOIN (SELECT DISTINCT ON (model_name) * FROM curve ORDER BY f1 DESC, threshold_pct) b USING (model_name)
