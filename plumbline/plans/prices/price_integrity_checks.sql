WITH bars AS (
    SELECT
        *,
        lag(trade_date IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY bar_id) AS previous_date,
        if(isfinite(high_price), high_price, NULL) AS high,
        if(isfinite(low_price), low_price, NULL) AS low,
        if(isfinite(close_price), close_price, NULL) AS closing
    FROM stock_prices
)
SELECT
    ticker,
    count(*) AS n_bars,
    count(*) FILTER ((high >= low) IS NOT TRUE) AS bad_high_low,
    count(*) FILTER ((high >= closing) IS NOT TRUE) AS bad_high_close,
    count(*) FILTER ((low <= closing) IS NOT TRUE) AS bad_low_close,
    count(*) FILTER ((volume > 0) IS NOT TRUE) AS bad_volume,
    count(*) - count(trade_date) AS missing_dates,
    count(trade_date) - count(DISTINCT trade_date) AS repeated_dates,
    count(*) FILTER (trade_date < previous_date) AS late_bars,
    bad_high_low + bad_high_close + bad_low_close + bad_volume + missing_dates + repeated_dates = 0 AS passed
FROM bars
GROUP BY ticker
