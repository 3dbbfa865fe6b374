WITH trimmed AS (
    SELECT *, regexp_replace(ts_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS typed FROM chat_logs
), formed AS (
    SELECT
        *,
        regexp_split_to_array(typed, '[-/ :]|\BT\B') AS part,
        CASE
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?') THEN 'iso'
            WHEN regexp_full_match(typed, '\d\d/\d\d/\d{4} \d\d:\d\d(:\d\d)?') THEN 'day_first'
            WHEN regexp_full_match(typed, '\d\d-\d\d-\d{4} \d\d:\d\d(:\d\d)?') THEN 'month_first'
            WHEN regexp_full_match(typed, '\d{4}/\d\d/\d\d \d\d:\d\d(:\d\d)?') THEN 'year_slash'
            WHEN regexp_full_match(typed, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d(:\d\d)?') THEN 'month_name'
        END AS date_form
    FROM trimmed
), spelled AS (
    SELECT *, array_to_string((part || ['00', '00', '00'])[:6], ' ') AS fields FROM formed
)
SELECT
    * EXCLUDE (typed, part, fields),
    CASE
        WHEN list_contains(part, '0000') OR part[4] > '23' OR part[6] > '59' THEN NULL
        WHEN date_form IN ('iso', 'year_slash') THEN try_strptime(fields, '%Y %m %d %H %M %S')
        WHEN date_form = 'day_first' THEN try_strptime(fields, '%d %m %Y %H %M %S')
        WHEN date_form = 'month_first' THEN try_strptime(fields, '%m %d %Y %H %M %S')
        WHEN date_form = 'month_name' THEN try_strptime(fields, '%d %b %Y %H %M %S')
    END AS ts
FROM spelled
