SELECT
    store_id,
    sale_date,
    sales,
    CASE WHEN count(*) OVER frame = 30 THEN avg(sales) OVER frame END AS mean_30,
    CASE WHEN count(*) OVER frame = 30 THEN list_stddev_samp(list(sales) OVER frame) END AS std_30,
    sales - lag(sales) OVER (PARTITION BY store_id ORDER BY sale_date) AS change
FROM ${sales_clean_series}
WINDOW frame AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
