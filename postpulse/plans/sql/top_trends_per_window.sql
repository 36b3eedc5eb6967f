WITH {{decoded_posts}}, {{trend_windows}},
ranked AS (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start
           ORDER BY post_count DESC, hashtag COLLATE "C" ASC) AS INTEGER) AS rank,
         hashtag, post_count
  FROM trends
)
SELECT * FROM ranked WHERE rank <= 3
