WITH {{decoded_posts}}
SELECT "partition", "offset",
       CASE sentiment WHEN 'positivo' THEN 1.0 WHEN 'negativo' THEN -1.0 ELSE 0.0 END AS score
FROM posts_full WHERE text IS NOT NULL
