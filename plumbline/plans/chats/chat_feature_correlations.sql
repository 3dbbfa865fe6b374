WITH cells AS ${customer_feature_values},
pairs AS (
    SELECT
        a.feature AS column_a,
        b.feature AS column_b,
        count(a.x + b.x) AS n,
        CASE
            WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x)
        END AS r,
        column_b = 'churned_30d' AND column_a != column_b AND r IS NOT NULL AS ranked
    FROM cells a JOIN cells b USING (customer_id)
    GROUP BY a.feature, b.feature
)
SELECT
    column_a, column_b, n, r,
    if(ranked, row_number() OVER (PARTITION BY ranked ORDER BY round(abs(r), 9) DESC, column_a), NULL)::INTEGER
        AS label_rank
FROM pairs
