WITH {{decoded_posts}}
SELECT "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS value,
  CASE WHEN "user" IS NULL AND text IS NULL AND hashtag IS NULL AND likes IS NULL
            AND ts_text IS NULL AND sensitive IS NULL THEN 'unreadable'
       WHEN text IS NULL THEN 'no_text' WHEN hashtag IS NULL THEN 'no_hashtag'
       WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM posts_full
WHERE ("user" IS NULL AND text IS NULL AND hashtag IS NULL AND likes IS NULL
       AND ts_text IS NULL AND sensitive IS NULL)
   OR text IS NULL OR hashtag IS NULL OR event_time IS NULL
