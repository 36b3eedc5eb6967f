WITH {{decoded_posts}}
SELECT "partition", "offset", "user", text, ts_text AS "timestamp" FROM posts_full WHERE is_alert
