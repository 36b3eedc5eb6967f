WITH {{decoded_posts}}
SELECT "user" AS username, text, 'Contenido sensible detectado' AS alert_reason,
       TIMESTAMPTZ '2026-05-05 12:00:00+00' AS "timestamp"
FROM posts_full WHERE is_alert
