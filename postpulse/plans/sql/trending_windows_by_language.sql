WITH post_records AS (SELECT * FROM market_post_records),
{{decoded_posts}},
{{trend_windows}},
by_language AS (
  SELECT hashtag, window_start, window_start + INTERVAL 30 SECOND AS window_end,
         try(decode(value))::JSON->>'$.lang' AS lang, count(*) AS post_count,
         CAST(sum(like_count) AS BIGINT) AS total_likes
  FROM post_windows GROUP BY ALL
)
SELECT *, CAST(sum(post_count) OVER (PARTITION BY hashtag, window_start) AS BIGINT) AS window_posts
FROM by_language QUALIFY window_posts > 5
