WITH swept AS (
    SELECT
        model_name,
        threshold_pct::INTEGER AS threshold_pct,
        count(*) AS n,
        count(*) FILTER (label = 1 AND score >= threshold_pct / 100)::HUGEINT AS tp,
        count(*) FILTER (label = 1 AND score < threshold_pct / 100)::HUGEINT AS fn,
        count(*) FILTER (label = 0 AND score >= threshold_pct / 100)::HUGEINT AS fp
    FROM (SELECT *, unnest(range(5, 96)) AS threshold_pct FROM ${cases_with_outcome})
    GROUP BY model_name, threshold_pct
), rounded AS (
    SELECT
        *,
        list_transform(
            [
                [2400000 * fn, n],
                [2400000 * fp, n],
                [2400000 * (10000 * fn + 500 * fp), n],
                [20000 * tp, greatest(2 * tp + fp + fn, 1)]
            ],
            lambda q: ((2 * q[1] + q[2]) // (2 * q[2]) - ((2 * q[1]) % (4 * q[2]) = q[2])::INTEGER)::BIGINT
        ) AS half_even
    FROM swept
)
SELECT
    model_name, threshold_pct,
    half_even[1] AS daily_fn, half_even[2] AS daily_fp, half_even[3] AS daily_cost, half_even[4] / 10000 AS f1
FROM rounded
