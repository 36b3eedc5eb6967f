SELECT username AS "user", text, "timestamp" FROM alert_events
ORDER BY "timestamp" DESC NULLS FIRST, username COLLATE "C" ASC NULLS LAST,
         text COLLATE "C" ASC NULLS LAST
LIMIT 20
