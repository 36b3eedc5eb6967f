WITH {{decoded_posts}}
SELECT "partition", "offset", phrase AS matched FROM posts_full WHERE text IS NOT NULL
