SELECT username, text, alert_reason, "timestamp" FROM alert_events
WHERE "timestamp" >= TIMESTAMPTZ '2026-05-05 11:00:00+00'
ORDER BY "timestamp" DESC, username COLLATE "C" ASC NULLS LAST, text COLLATE "C" ASC NULLS LAST,
         alert_reason COLLATE "C" ASC NULLS LAST
LIMIT 20
