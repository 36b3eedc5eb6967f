WITH {{decoded_posts}}
SELECT "partition", "offset", sentiment FROM posts_full WHERE text IS NOT NULL
