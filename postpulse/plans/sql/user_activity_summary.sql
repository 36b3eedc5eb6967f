WITH {{decoded_posts}}
SELECT "user", count(*) AS posts, count(DISTINCT hashtag) AS hashtags,
       count(*) FILTER (WHERE is_alert) AS alerts,
       count(*) FILTER (WHERE sentiment = 'positivo') AS positivo,
       count(*) FILTER (WHERE sentiment = 'negativo') AS negativo,
       count(*) FILTER (WHERE sentiment = 'neutro') AS neutro,
       min(event_time) AS first_post, max(event_time) AS last_post
FROM posts_full WHERE "user" IS NOT NULL GROUP BY "user"
