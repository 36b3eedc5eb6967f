WITH trend_raw AS (
  SELECT "timestamp" AS arrival, "partition", "offset",
         CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM trend_records
),
decoded AS (
  SELECT arrival, "partition", "offset", j->>'$.hashtag' AS hashtag,
         j->>'$.window_start' AS window_start, j->>'$.window_end' AS window_end,
         CASE WHEN json_type(j, '$.post_count') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j->>'$.post_count' AS BIGINT) END AS post_count,
         CASE WHEN json_type(j, '$.total_likes') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j->>'$.total_likes' AS BIGINT) END AS total_likes
  FROM trend_raw
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag, window_start
                               ORDER BY arrival DESC, "partition" DESC, "offset" DESC) AS rn
  FROM decoded WHERE hashtag IS NOT NULL AND window_start IS NOT NULL
)
SELECT hashtag, window_start, window_end, post_count, total_likes FROM ranked WHERE rn = 1
