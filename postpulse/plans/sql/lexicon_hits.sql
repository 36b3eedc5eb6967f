WITH {{decoded_posts}}
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, CAST(neg AS INTEGER) AS neg
FROM posts_full WHERE text IS NOT NULL
