WITH records AS (
  SELECT 'post_records' AS source, "partition", "offset", key, value FROM post_records
  UNION ALL SELECT 'market_post_records', "partition", "offset", key, value FROM market_post_records
  UNION ALL SELECT 'sentiment_records', "partition", "offset", key, value FROM sentiment_records
  UNION ALL SELECT 'alert_records', "partition", "offset", key, value FROM alert_records
),
texts AS (SELECT *, try(decode(value)) AS v FROM records),
decoded AS (SELECT *, CASE WHEN try(json_type(v)) = 'OBJECT' THEN v END AS j FROM texts),
gone AS (
  SELECT source, "partition", "offset", j->>'$.text' AS text FROM decoded
  WHERE try(decode(key)) IN ('radio_vecinal_fm', 'marcador_envivo')
     OR j->>'$.user' IN ('radio_vecinal_fm', 'marcador_envivo')
),
messages AS (
  SELECT message_id FROM notification_outbox WHERE username IN ('radio_vecinal_fm', 'marcador_envivo')
)
SELECT source, "partition", "offset" AS row_id FROM gone
UNION ALL SELECT 'alert_events', NULL, id FROM alert_events
  WHERE username IN ('radio_vecinal_fm', 'marcador_envivo')
UNION ALL SELECT 'notification_outbox', NULL, message_id FROM messages
UNION ALL SELECT 'delivery_receipts', NULL, receipt_id FROM delivery_receipts
  WHERE message_id IN (SELECT message_id FROM messages)
UNION ALL SELECT 'sentiment_analysis', NULL, id FROM sentiment_analysis
  WHERE text <> '' AND text IN (SELECT text FROM gone)
