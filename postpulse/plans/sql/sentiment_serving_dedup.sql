SELECT min(id) AS id, text, sentiment, confidence, "timestamp" FROM sentiment_analysis
GROUP BY text, sentiment, confidence, "timestamp"
