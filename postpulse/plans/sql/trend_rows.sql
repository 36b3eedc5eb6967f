WITH {{decoded_posts}}, {{trend_windows}}
SELECT hashtag, post_count AS total_posts, window_start, window_end FROM trends
