WITH targets AS (
    SELECT t.ticker, t.i, t.close_price AS actual, sum((6 - t.i + p.i) * p.close_price) / 15 AS forecast
    FROM ${validated_bars} t
    JOIN ${validated_bars} p ON p.ticker = t.ticker AND p.i BETWEEN t.i - 5 AND t.i - 1
    WHERE t.i > floor(0.8 * t.n)
    GROUP BY t.ticker, t.i, t.close_price
), moves AS (
    SELECT *, actual - lag(actual) OVER series AS a, forecast - lag(forecast) OVER series AS f
    FROM targets
    WINDOW series AS (PARTITION BY ticker ORDER BY i)
)
SELECT
    ticker,
    count(*) AS n_test,
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse,
    100 * avg(abs(actual - forecast) / (abs(actual) + 1e-8)) AS mape,
    100 * count(*) FILTER ((a >= 1e-9) = (f >= 1e-9) AND (a <= -1e-9) = (f <= -1e-9)) / nullif(count(a), 0)
        AS direction_pct,
    CASE WHEN mape < 2 THEN 'deploy' WHEN mape < 5 THEN 'supplementary' ELSE 'reject' END AS decision
FROM moves
GROUP BY ticker
