-- Posts that arrived more than once, with arrivals, distinct versions, landing span and like gain.
WITH marked AS (
    SELECT *, max(landed_at) OVER (PARTITION BY id) AS last_landed_at FROM raw_posts
)
SELECT id,
       count(*) AS arrivals,
       count(DISTINCT row(date, raw_content, lang, "user", like_count, view_count, reply_count, retweet_count, landed_at)) AS distinct_versions,
       min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       max(like_count) FILTER (WHERE landed_at = last_landed_at) - min(like_count) AS like_gain
FROM marked
GROUP BY id
HAVING count(*) > 1
