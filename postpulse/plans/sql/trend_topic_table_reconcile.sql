WITH {{trend_events}},
topic AS (
  SELECT hashtag,
         CAST(coalesce(try_strptime(window_start, '%Y-%m-%dT%H:%M:%S.%gZ'),
                       try_strptime(window_start, '%Y-%m-%d %H:%M:%S')) AS TIMESTAMPTZ)
           AS window_start,
         post_count
  FROM trend_events
),
topic_max AS (
  SELECT hashtag, window_start, max(post_count) AS topic_posts FROM topic
  WHERE hashtag IS NOT NULL AND window_start IS NOT NULL AND post_count IS NOT NULL
  GROUP BY ALL
),
table_max AS (
  SELECT hashtag, window_start, CAST(max(total_posts) AS BIGINT) AS table_posts
  FROM trending_hashtags
  WHERE hashtag IS NOT NULL AND window_start IS NOT NULL AND total_posts IS NOT NULL
  GROUP BY ALL
)
SELECT coalesce(a.hashtag, b.hashtag) AS hashtag,
       coalesce(a.window_start, b.window_start) AS window_start, topic_posts, table_posts
FROM topic_max a FULL OUTER JOIN table_max b
  ON a.hashtag = b.hashtag AND a.window_start = b.window_start
WHERE topic_posts IS DISTINCT FROM table_posts
