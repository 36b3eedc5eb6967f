WITH {{sentiment_events}}
SELECT hashtag, count(*) FILTER (WHERE sentiment = 'positivo') AS positivo,
       count(*) FILTER (WHERE sentiment = 'negativo') AS negativo,
       count(*) FILTER (WHERE sentiment = 'neutro') AS neutro
FROM sentiment_events GROUP BY hashtag
