SELECT
    store_id,
    count(sale_date) AS n_days,
    count(*) FILTER (is_filled) AS n_filled,
    count(sale_date) = 0 AS left_out
FROM (SELECT DISTINCT store_id FROM daily_sales)
LEFT JOIN ${sales_clean_series} USING (store_id)
GROUP BY store_id
