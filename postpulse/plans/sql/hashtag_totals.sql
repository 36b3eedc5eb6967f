WITH {{trend_events}}
SELECT hashtag, CAST(sum(post_count) AS BIGINT) AS total_posts,
       CAST(sum(total_likes) AS BIGINT) AS total_likes, count(*) AS windows_appeared
FROM trend_events GROUP BY hashtag
