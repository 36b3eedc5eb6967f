WITH {{sentiment_events}}
SELECT hashtag, sentiment, count(*) AS count FROM sentiment_events GROUP BY ALL
