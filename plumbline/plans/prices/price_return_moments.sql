WITH deviations AS (
    SELECT ticker, daily_return, daily_return - avg(daily_return) OVER (PARTITION BY ticker) AS d
    FROM ${daily_returns}
    WHERE daily_return IS NOT NULL
)
SELECT
    ticker,
    count(*) AS n_returns,
    avg(daily_return) AS mean_return,
    CASE WHEN avg(d * d) >= 1e-18 THEN avg(pow(d, 3)) / pow(avg(d * d), 1.5) END AS skew,
    CASE WHEN avg(d * d) >= 1e-18 THEN avg(pow(d, 4)) / pow(avg(d * d), 2) - 3 END AS excess_kurtosis
FROM deviations
GROUP BY ticker
