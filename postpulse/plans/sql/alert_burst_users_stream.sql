WITH {{decoded_posts}}
SELECT "user", to_timestamp(CAST(floor(event_secs / 600.0) AS BIGINT) * 600) AS window_start,
       count(*) AS alerts
FROM posts_full WHERE is_alert AND "user" IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3
