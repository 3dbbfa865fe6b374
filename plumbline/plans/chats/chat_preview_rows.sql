WITH numbered AS (
    SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, ts, log_id) AS position, log_id, customer_id, ts
    FROM ${chat_repair_timestamps}
)
SELECT 'head' AS preview, * FROM numbered WHERE position <= 10
UNION ALL
SELECT 'tail', * FROM numbered WHERE position > (SELECT count(*) - 10 FROM numbered)
