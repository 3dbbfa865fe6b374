SELECT
    post_id,
    array_to_string(
        regexp_extract_all(
            regexp_replace(lower(replace(text, 'İ', 'i' || chr(775))), '(http|www)[^\t-\r\x{85}\pZ]+', ' ', 'g'),
            '[a-z0-9]+'
        ),
        ' '
    ) AS clean_text,
    label
FROM social_posts
WHERE clean_text != ''
