SELECT * REPLACE (nullif(text, '') AS text, nullif(platform, '') AS platform, nullif(lang, '') AS lang)
FROM social_posts
