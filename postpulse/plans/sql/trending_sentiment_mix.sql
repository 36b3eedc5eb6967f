WITH {{decoded_posts}}, {{trend_windows}}
SELECT hashtag, window_start, count(*) AS posts,
       count(*) FILTER (WHERE sentiment = 'positivo') AS positivo,
       count(*) FILTER (WHERE sentiment = 'negativo') AS negativo,
       count(*) FILTER (WHERE sentiment = 'neutro') AS neutro,
       count(*) FILTER (WHERE text IS NULL) AS no_text
FROM post_windows GROUP BY hashtag, window_start HAVING count(*) > 5
