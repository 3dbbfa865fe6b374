WITH records AS ${parsed_records},
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM records) UNPIVOT INCLUDE NULLS (item FOR column_name IN (COLUMNS(*)))
), categories AS (
    SELECT * FROM cells WHERE column_name IN ('department', 'insurance_type', 'gender')
)
SELECT 'rows' AS finding, '' AS column_name, '' AS item, count(*) AS n, NULL::DOUBLE AS pct FROM records
UNION ALL
SELECT 'duplicates', '', '', count(*) - count(DISTINCT record_id), NULL FROM records
UNION ALL
SELECT 'missing', column_name, '', count(*) - count(item), round_even(10000 * (count(*) - count(item)) / count(*), 0) / 100
FROM cells GROUP BY column_name
UNION ALL
SELECT
    'out_of_range',
    unnest(['age', 'bmi', 'length_of_stay_days']),
    '',
    unnest([
        count(*) FILTER (age < 0 OR age > 120),
        count(*) FILTER (bmi < 10 OR bmi > 60),
        count(*) FILTER (length_of_stay_days < 0 OR length_of_stay_days > 60)
    ]),
    NULL
FROM records
UNION ALL
SELECT 'distinct', column_name, '', count(DISTINCT item), NULL FROM categories GROUP BY column_name
UNION ALL
SELECT 'category', column_name, item, count(*), NULL FROM categories WHERE item IS NOT NULL GROUP BY column_name, item
UNION ALL
SELECT 'class', column_name, item, count(*), round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10
FROM cells WHERE column_name = 'readmitted_30d' AND item IS NOT NULL GROUP BY column_name, item
