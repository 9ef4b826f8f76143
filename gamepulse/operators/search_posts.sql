-- Default post search over the whole span: any tracked hashtag, English, no excluded word.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, like_count DESC) AS rn
    FROM raw_posts
)
SELECT id AS post_id, date AS datetime
FROM ranked
WHERE rn = 1
  AND raw_content IS NOT NULL
  AND lang = 'en'
  AND list_has_any(
        list_transform(regexp_extract_all(raw_content, '#([\p{L}\p{N}_]+)', 1), lambda t: lower(t)),
        ['xbox', 'xboxseriesx', 'xboxseriess', 'xboxone', 'xboxgames', 'xboxgamepass', 'xboxlive',
         'xboxcommunity', 'xboxlivegold', 'xboxgamepassultimate', 'gamepassultimate'])
  AND NOT list_has_any(
        regexp_extract_all(lower(raw_content), '[\p{L}\p{N}_]+'),
        ['sale', 'discount', 'buy', 'shop', 'promote', 'click', 'shopify', 'playstation', 'ps5', 'ps4',
         'nintendo', 'nintendoswitch'])
