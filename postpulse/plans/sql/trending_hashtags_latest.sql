SELECT id, hashtag, total_posts, window_start, window_end, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY hashtag, window_start
           ORDER BY total_posts DESC NULLS LAST, created_at DESC NULLS LAST, id DESC) AS rn
  FROM trending_hashtags WHERE hashtag IS NOT NULL AND window_start IS NOT NULL
) WHERE rn = 1
