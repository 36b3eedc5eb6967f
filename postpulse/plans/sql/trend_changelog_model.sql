WITH {{decoded_posts}}, {{trend_windows}},
per_batch AS (
  SELECT hashtag, window_start,
         to_timestamp(CAST(floor(epoch(arrival) / 10) AS BIGINT) * 10) AS batch_start,
         count(*) AS n, sum(like_count) AS likes
  FROM post_windows GROUP BY ALL
),
running AS (
  SELECT batch_start, hashtag, window_start, window_start + INTERVAL 30 SECOND AS window_end,
         sum(n) OVER w AS post_count, CAST(sum(likes) OVER w AS BIGINT) AS total_likes
  FROM per_batch
  WINDOW w AS (PARTITION BY hashtag, window_start ORDER BY batch_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batch_start, hashtag, window_start, window_end, CAST(post_count AS BIGINT) AS post_count,
       total_likes
FROM running WHERE post_count > 5
