WITH {{decoded_posts}},
hourly AS (
  SELECT hashtag, CAST(floor(event_secs / 3600.0) AS BIGINT) AS hour, count(*) AS posts
  FROM posts_timed WHERE hashtag IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT h.hashtag, h.hour, h.posts, coalesce(sum(b.posts), 0) / 24.0 AS baseline
  FROM hourly h LEFT JOIN hourly b
    ON b.hashtag = h.hashtag AND b.hour >= h.hour - 24 AND b.hour < h.hour
  WHERE h.posts > 5 GROUP BY ALL
)
SELECT hashtag, to_timestamp(hour * 3600) AS hour_start, posts, CAST(baseline AS DOUBLE) AS baseline,
       CASE WHEN baseline > 0 THEN posts / CAST(baseline AS DOUBLE) END AS surge
FROM compared
