WITH {{decoded_posts}}
SELECT hashtag, date_trunc('hour', event_time) AS hour_start, count(*) AS posts,
       count(DISTINCT "user") AS users, CAST(sum(like_count) AS BIGINT) AS total_likes,
       count(*) FILTER (WHERE is_alert) AS alerts
FROM posts_full WHERE hashtag IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
