WITH indexed AS (
    SELECT
        *,
        row_number() OVER series - 1 AS i,
        count(*) OVER (PARTITION BY store_id) AS n,
        avg(sales) OVER (series ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS centred
    FROM ${sales_clean_series}
    WINDOW series AS (PARTITION BY store_id ORDER BY sale_date)
    QUALIFY n >= 14
), ends AS (
    SELECT
        store_id,
        regr_slope(centred, i) FILTER (i BETWEEN 3 AND 9) AS head_slope,
        regr_intercept(centred, i) FILTER (i BETWEEN 3 AND 9) AS head_intercept,
        regr_slope(centred, i) FILTER (i BETWEEN n - 11 AND n - 5) AS tail_slope,
        regr_intercept(centred, i) FILTER (i BETWEEN n - 11 AND n - 5) AS tail_intercept
    FROM indexed
    GROUP BY store_id
), trended AS (
    SELECT
        store_id, sale_date, sales, dayofweek(sale_date) AS weekday,
        CASE
            WHEN i < 3 THEN head_intercept + head_slope * i
            WHEN i >= n - 3 THEN tail_intercept + tail_slope * i
            ELSE centred
        END AS trend
    FROM indexed JOIN ends USING (store_id)
), weekdays AS (
    SELECT store_id, weekday, avg(sales - trend) - avg(avg(sales - trend)) OVER (PARTITION BY store_id) AS seasonal
    FROM trended
    GROUP BY store_id, weekday
)
SELECT store_id, sale_date, sales, trend, seasonal, sales - trend - seasonal AS residual
FROM trended JOIN weekdays USING (store_id, weekday)
