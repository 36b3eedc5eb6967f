WITH alert_raw AS (
  SELECT CASE WHEN try(json_type(try(decode(value)))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM alert_records
),
alerts AS (
  SELECT DISTINCT j->>'$.user' AS "user", j->>'$.text' AS text, j->>'$.timestamp' AS ts_text
  FROM alert_raw WHERE j->>'$.user' IS NOT NULL
),
timed AS (
  SELECT *, TRY_CAST(regexp_extract(ts_text, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS ms
  FROM alerts
)
SELECT "user", count(*) AS alerts,
       min(CASE WHEN (ms - ms % 1000) // 1000 BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp((ms - ms % 1000) // 1000) END) AS first_alert,
       max(CASE WHEN (ms - ms % 1000) // 1000 BETWEEN -62135596800 AND 253402300799
                THEN to_timestamp((ms - ms % 1000) // 1000) END) AS last_alert
FROM timed GROUP BY "user" HAVING count(*) >= 3
