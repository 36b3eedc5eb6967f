WITH {{decoded_posts}}
SELECT hashtag, date_trunc('minute', event_time) AS minute_start, count(*) AS posts,
       CAST(sum(like_count) AS BIGINT) AS total_likes
FROM posts_full WHERE hashtag IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
