SELECT
    image_id,
    subset_name,
    list_transform(pixels, lambda pixel: (pixel / 255)::FLOAT) AS scaled,
    list_min(scaled) AS min_value,
    list_max(scaled) AS max_value,
    digit AS label,
    if(digit IS NULL, NULL, list_transform(range(10), lambda place: (place = digit)::INTEGER)) AS one_hot
FROM (SELECT *, if(label BETWEEN 0 AND 9, label, NULL) AS digit FROM digit_images)
WHERE len(pixels) = 784 AND len(list_filter(pixels, lambda pixel: pixel BETWEEN 0 AND 255)) = 784
