WITH bars AS (
    SELECT
        ticker, trade_date, i, n, close_price AS c, volume::DOUBLE AS v,
        coalesce(100 * (close_price / nullif(lag(close_price) OVER (PARTITION BY ticker ORDER BY i), 0) - 1), 0) AS r
    FROM ${validated_bars}
), bounds AS (
    SELECT ticker, min(c) AS c0, max(c) AS c1, min(r) AS r0, max(r) AS r1, min(v) AS v0, max(v) AS v1
    FROM bars
    WHERE i < floor(0.8 * n)
    GROUP BY ticker
), scaled AS (
    SELECT
        ticker, trade_date, i, floor(0.8 * (n - 20)) AS t,
        [
            (c - c0) / if(c1 = c0, 1, c1 - c0),
            (r - r0) / if(r1 = r0, 1, r1 - r0) * 2 - 1,
            (v - v0) / if(v1 = v0, 1, v1 - v0)
        ] AS channels
    FROM bars JOIN bounds USING (ticker)
)
SELECT
    ticker,
    trade_date,
    list(channels) OVER (PARTITION BY ticker ORDER BY i ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history,
    channels[1] AS target,
    CASE WHEN i - 20 < floor(0.9 * t) THEN 'train' WHEN i - 20 < t THEN 'validation' ELSE 'test' END AS split
FROM scaled
QUALIFY i >= 20
