WITH totals AS (
    SELECT store_id, sale_date, sum(amount) FILTER (isfinite(amount)) AS total
    FROM daily_sales
    WHERE sale_date IS NOT NULL
    GROUP BY store_id, sale_date
), calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM totals
    GROUP BY store_id
    HAVING count(total) > 0
), known AS (
    SELECT * FROM totals WHERE total IS NOT NULL
)
SELECT
    c.store_id,
    c.sale_date,
    CASE
        WHEN p.sale_date < n.sale_date
            THEN p.total + (n.total - p.total) / (n.sale_date - p.sale_date) * (c.sale_date - p.sale_date)
        ELSE coalesce(p.total, n.total)
    END AS sales,
    p.sale_date IS DISTINCT FROM c.sale_date AS is_filled
FROM calendar c
ASOF LEFT JOIN known p ON p.store_id = c.store_id AND p.sale_date <= c.sale_date
ASOF LEFT JOIN known n ON n.store_id = c.store_id AND n.sale_date >= c.sale_date
