WITH framed AS (
    SELECT
        *,
        row_number() OVER series AS n,
        100 * close_price / first(close_price) OVER series AS index_100,
        list(close_price) OVER (series ROWS 59 PRECEDING) AS closes,
        list(daily_return) OVER (series ROWS 59 PRECEDING) AS returns
    FROM ${daily_returns}
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)
SELECT
    ticker, trade_date, close_price, daily_return, index_100,
    CASE WHEN n >= 20 THEN list_avg(closes[-20:]) END AS sma_20,
    CASE WHEN n >= 60 THEN list_avg(closes) END AS sma_60,
    CASE WHEN n > 20 THEN list_stddev_samp(returns[-20:]) * sqrt(252) * 100 END AS vol_20,
    CASE WHEN n > 30 THEN list_stddev_samp(returns[-30:]) * sqrt(252) * 100 END AS vol_30,
    CASE WHEN n > 60 THEN list_stddev_samp(returns) * sqrt(252) * 100 END AS vol_60
FROM framed
