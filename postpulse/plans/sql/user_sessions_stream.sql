WITH {{decoded_posts}},
ordered AS (
  SELECT "user", event_time, event_secs,
         CASE WHEN lag(event_secs) OVER (PARTITION BY "user" ORDER BY event_secs) IS NULL
                OR event_secs - lag(event_secs) OVER (PARTITION BY "user" ORDER BY event_secs) >= 300
              THEN 1 ELSE 0 END AS new_session
  FROM posts_full WHERE "user" IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY event_secs, new_session DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM ordered
)
SELECT "user", min(event_time) AS session_start,
       max(event_time) + INTERVAL 5 MINUTE AS session_end, count(*) AS posts
FROM numbered GROUP BY "user", session
