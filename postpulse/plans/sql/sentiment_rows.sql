WITH {{decoded_posts}}
SELECT text, sentiment, 0.8 AS confidence, TIMESTAMPTZ '2026-05-05 12:00:00+00' AS "timestamp"
FROM posts_full WHERE text IS NOT NULL
