SELECT hashtag AS metric, total_posts AS value FROM trending_hashtags
WHERE window_start >= TIMESTAMPTZ '2026-05-05 11:00:00+00'
ORDER BY total_posts DESC NULLS FIRST, hashtag COLLATE "C" ASC LIMIT 10
