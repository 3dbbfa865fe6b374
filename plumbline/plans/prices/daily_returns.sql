SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return
FROM (
    SELECT DISTINCT ON (ticker, trade_date) ticker, trade_date, close_price
    FROM stock_prices
    WHERE trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    ORDER BY bar_id
)
