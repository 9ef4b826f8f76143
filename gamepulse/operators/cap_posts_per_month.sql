-- First 20000 searched posts of each UTC month, newest first, then by id descending.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, like_count DESC) AS rn
    FROM raw_posts
), selected AS (
    SELECT id AS post_id, date AS datetime,
           CAST(date_trunc('month', date AT TIME ZONE 'UTC') AS DATE) AS month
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
), positioned AS (
    SELECT post_id, month,
           CAST(row_number() OVER (PARTITION BY month ORDER BY datetime DESC, post_id DESC) AS INTEGER) AS position
    FROM selected
)
SELECT post_id, month, position FROM positioned WHERE position <= 20000
