WITH {{decoded_posts}},
kept AS (
  SELECT * FROM posts_full
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY arrival, "partition", "offset") = 1
),
usable AS (SELECT * FROM kept WHERE "user" IS NOT NULL AND event_time IS NOT NULL)
SELECT a."partition", a."offset", a."user", a.event_time, a.text,
       count(p."offset") AS prior_posts,
       count(*) FILTER (p.sentiment = 'negativo') AS prior_negative,
       count(*) FILTER (p.is_alert) AS prior_alerts,
       max(p.event_time) AS previous_post
FROM usable a LEFT JOIN usable p
  ON p."user" = a."user" AND p.event_secs >= a.event_secs - 86400 AND p.event_secs < a.event_secs
WHERE a.is_alert GROUP BY ALL
