SELECT min(id) AS id, username, text, alert_reason, "timestamp" FROM alert_events
GROUP BY username, text, alert_reason, "timestamp"
