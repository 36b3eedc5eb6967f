WITH {{decoded_posts}}, {{trend_windows}}
SELECT hashtag, min(window_start) AS first_window_start, count(*) AS trending_windows,
       max(post_count) AS peak_posts
FROM trends GROUP BY hashtag
