WITH {{decoded_posts}}
SELECT hashtag, count(*) AS posts, count(like_count) AS liked_posts,
       CAST(sum(like_count) AS BIGINT) AS total_likes, max(like_count) AS max_likes,
       avg(like_count) AS avg_likes
FROM posts_full WHERE hashtag IS NOT NULL GROUP BY hashtag
