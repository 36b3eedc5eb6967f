WITH {{sentiment_events}}
SELECT sentiment, count(*) AS total FROM sentiment_events GROUP BY ALL
