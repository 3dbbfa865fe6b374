SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS i, count(*) OVER (PARTITION BY ticker) AS n
FROM stock_prices
WHERE ticker IN (SELECT ticker FROM ${price_integrity_checks} WHERE passed)
