WITH daily_sales AS (
    SELECT o_orderpriority AS store_id, o_orderdate::DATE AS sale_date, o_totalprice AS amount
    FROM orders
    WHERE o_orderpriority IS NOT NULL
), forecasts AS (
    SELECT
        store_id AS priority,
        sales AS revenue,
        (
            lag(sales, 5) OVER series + 2 * lag(sales, 4) OVER series + 3 * lag(sales, 3) OVER series
            + 4 * lag(sales, 2) OVER series + 5 * lag(sales, 1) OVER series
        ) / 15 AS forecast
    FROM ${sales_clean_series}
    WINDOW series AS (PARTITION BY store_id ORDER BY sale_date)
    QUALIFY forecast IS NOT NULL AND row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) <= 60
)
SELECT
    priority,
    count(*) AS n_test,
    avg(abs(revenue - forecast)) AS mae,
    sqrt(avg(pow(revenue - forecast, 2))) AS rmse,
    100 * avg(abs(revenue - forecast) / revenue) FILTER (revenue > 1) AS mape
FROM forecasts
GROUP BY priority
