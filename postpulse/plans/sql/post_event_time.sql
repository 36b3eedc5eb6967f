WITH {{decoded_posts}}
SELECT "partition", "offset", event_time FROM posts_full
