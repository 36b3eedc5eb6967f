WITH {{decoded_posts}}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS posts,
       count(*) FILTER (WHERE epoch(arrival) - epoch(event_time) > 60) AS late_posts,
       max(epoch(arrival) - epoch(event_time)) AS max_delay_seconds
FROM posts_full WHERE event_time IS NOT NULL GROUP BY ALL
