WITH {{decoded_posts}}
SELECT "partition", "offset", like_count AS likes FROM posts_full
