SELECT window_start AS time, total_posts AS post_count FROM trending_hashtags
ORDER BY window_start ASC NULLS LAST
