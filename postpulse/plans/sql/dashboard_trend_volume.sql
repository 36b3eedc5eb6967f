SELECT window_start AS time, total_posts FROM trending_hashtags
WHERE window_start >= TIMESTAMPTZ '2026-05-05 11:00:00+00'
ORDER BY window_start
