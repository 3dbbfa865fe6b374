WITH returns AS (
    SELECT ticker, 100 * daily_return AS x FROM ${daily_returns} WHERE daily_return IS NOT NULL
), ranges AS (
    SELECT ticker, if(max(x) - min(x) < 1e-9, 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM returns
    GROUP BY ticker
), binned AS (
    SELECT ticker, x, least(59, floor(60 * (x - lo) / (hi - lo) + 1e-9)) AS bin
    FROM returns JOIN ranges USING (ticker)
)
SELECT
    ticker,
    bin::INTEGER AS bin,
    lo + bin * (hi - lo) / 60 AS bin_start,
    lo + (bin + 1) * (hi - lo) / 60 AS bin_end,
    count(x) AS n
FROM (SELECT *, unnest(range(60)) AS bin FROM ranges) LEFT JOIN binned USING (ticker, bin)
GROUP BY ticker, bin, lo, hi
