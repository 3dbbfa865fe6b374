WITH scaled AS (
    SELECT *, if(score < 1e-5, 0, score::VARCHAR::DECIMAL(28, 24)) * 10000 AS digits
    FROM ${cases_with_threshold}
), rounded AS (
    SELECT *, (floor(digits + 0.5)::BIGINT - (digits % 2 = 0.5)::INTEGER) / 10000 AS probability
    FROM scaled
)
SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY probability DESC, case_id)::INTEGER AS rank,
    case_id,
    probability,
    CASE WHEN score > 0.66 THEN 'High' WHEN score > 0.33 THEN 'Medium' WHEN score > 0 THEN 'Low' END AS tier,
    score >= threshold AS contact
FROM rounded
QUALIFY rank <= 25
