WITH {{decoded_posts}}
SELECT "partition", "offset", 'alerts@example.org' AS recipient,
       '[ALERTA] Contenido sensible detectado' AS subject,
       'Se detectó contenido potencialmente sensible en la plataforma.' || chr(10) || chr(10)
       || 'Usuario: ' || coalesce("user", 'null') || chr(10)
       || 'Contenido: ' || text || chr(10)
       || 'Hora: 2026-05-05T12:00:00' || chr(10) || chr(10)
       || 'Este es un mensaje automático del sistema de monitoreo.' || chr(10)
       || 'Si conoces a esta persona, considera contactar a las líneas de ayuda.' || chr(10) AS body
FROM posts_full WHERE is_alert
