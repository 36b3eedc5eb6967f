WITH {{decoded_posts}}, {{trend_windows}}
SELECT hashtag, window_start, window_end, post_count, total_likes FROM window_counts
