sent_raw AS (
  SELECT "partition", "offset",
         CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM sentiment_records
),
sentiment_events AS (
  SELECT "partition", "offset", j->>'$.user' AS "user", j->>'$.hashtag' AS hashtag,
         j->>'$.sentiment' AS sentiment, j->>'$.text' AS text,
         CASE WHEN json_type(j, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(j->>'$.score' AS DOUBLE) END AS score
  FROM sent_raw
)
