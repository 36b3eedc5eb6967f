WITH {{sentiment_events}}
SELECT "partition", "offset", "user", hashtag, sentiment, score FROM sentiment_events
