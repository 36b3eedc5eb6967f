WITH {{decoded_posts}}
SELECT "user", text, ts_text AS "timestamp" FROM posts_full WHERE is_alert
