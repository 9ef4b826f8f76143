-- Latest version of each post (latest landed_at, then largest like_count), flattened.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, like_count DESC) AS rn
    FROM raw_posts
)
SELECT id AS post_id, date AS datetime, raw_content AS original_text, lang,
       "user".username AS username, "user".followers_count AS followers,
       like_count AS likes, coalesce(view_count, 0) AS views, reply_count AS replies, retweet_count AS retweets
FROM ranked
WHERE rn = 1
