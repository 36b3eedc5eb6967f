trend_raw AS (
  SELECT CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM trend_records
),
trend_events AS (
  SELECT j->>'$.hashtag' AS hashtag,
         CASE WHEN json_type(j, '$.post_count') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j->>'$.post_count' AS BIGINT) END AS post_count,
         CASE WHEN json_type(j, '$.total_likes') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(j->>'$.total_likes' AS BIGINT) END AS total_likes,
         j->>'$.window_start' AS window_start
  FROM trend_raw
)
