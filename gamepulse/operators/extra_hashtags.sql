-- Untracked hashtags of each post's latest version, lower-cased, in order, repeats kept.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, like_count DESC) AS rn
    FROM raw_posts
)
SELECT id AS post_id,
       list_filter(
           list_transform(regexp_extract_all(coalesce(raw_content, ''), '#([\p{L}\p{N}_]+)', 1), lambda t: lower(t)),
           lambda t: NOT list_contains(['xbox', 'xboxseriesx', 'xboxseriess', 'xboxone', 'xboxgames', 'xboxgamepass',
                                   'xboxlive', 'xboxcommunity', 'xboxlivegold', 'xboxgamepassultimate',
                                   'gamepassultimate'], t)
       ) AS extra_hashtags
FROM ranked
WHERE rn = 1
