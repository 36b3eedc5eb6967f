WITH {{decoded_posts}}
SELECT "user", hashtag, sentiment,
       CASE sentiment WHEN 'positivo' THEN 1.0 WHEN 'negativo' THEN -1.0 ELSE 0.0 END AS score, text
FROM posts_full WHERE text IS NOT NULL
