WITH {{decoded_posts}}, {{trend_windows}},
marked AS (
  SELECT *, window_start - lag(window_start) OVER by_time > INTERVAL 30 SECOND AS opens
  FROM trends WINDOW by_time AS (PARTITION BY hashtag ORDER BY window_start)
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashtag ORDER BY window_start) AS episode
  FROM marked
),
episodes AS (
  SELECT hashtag, min(window_start) AS episode_start, max(window_end) AS episode_end,
         count(*) AS windows, max(post_count) AS peak_posts
  FROM numbered GROUP BY hashtag, episode
)
SELECT e.*, count(*) AS posts, count(DISTINCT p."user") AS users,
       CAST(sum(p.like_count) AS BIGINT) AS total_likes
FROM episodes e JOIN posts_full p
  ON p.hashtag = e.hashtag AND p.event_time >= e.episode_start AND p.event_time < e.episode_end
GROUP BY ALL
