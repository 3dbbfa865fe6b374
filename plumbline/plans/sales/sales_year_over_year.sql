WITH placed AS (
    SELECT
        *,
        min(year(sale_date)) OVER (PARTITION BY store_id)::INTEGER AS first_year,
        row_number() OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date)::INTEGER AS position
    FROM ${sales_clean_series}
)
SELECT
    store_id, position, first_year,
    a.sale_date AS first_date, a.sales AS first_sales,
    b.sale_date AS second_date, b.sales AS second_sales
FROM (SELECT * FROM placed WHERE year(sale_date) = first_year) a
FULL JOIN (SELECT * FROM placed WHERE year(sale_date) = first_year + 1) b USING (store_id, position, first_year)
