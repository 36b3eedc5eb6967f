post_windows AS (
  SELECT p.*, to_timestamp(CAST(floor(event_secs / 10.0) AS BIGINT) * 10 - k * 10) AS window_start
  FROM posts_full p, (SELECT unnest([0, 1, 2]) AS k) ks
  WHERE hashtag IS NOT NULL AND event_time IS NOT NULL
),
window_counts AS (
  SELECT hashtag, window_start, window_start + INTERVAL 30 SECOND AS window_end,
         count(*) AS post_count, CAST(sum(like_count) AS BIGINT) AS total_likes
  FROM post_windows GROUP BY hashtag, window_start
),
trends AS (SELECT * FROM window_counts WHERE post_count > 5)
