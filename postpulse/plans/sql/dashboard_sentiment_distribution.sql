SELECT sentiment AS metric, count(*) AS value FROM sentiment_analysis
WHERE "timestamp" >= TIMESTAMPTZ '2026-05-05 11:00:00+00'
GROUP BY sentiment ORDER BY value DESC, metric COLLATE "C" ASC NULLS FIRST
