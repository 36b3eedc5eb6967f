WITH records AS (
  SELECT * FROM post_records UNION ALL SELECT * FROM trend_records
  UNION ALL SELECT * FROM sentiment_records UNION ALL SELECT * FROM alert_records
),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key, value
                               ORDER BY "timestamp", "partition", "offset") > 1 AS is_repeat,
         epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (
           PARTITION BY topic, "partition" ORDER BY "timestamp") AS gap
  FROM records
)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (coalesce(octet_length(value), 0) = 0) AS empty_values,
       count(*) FILTER (is_repeat) AS repeats,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       max(gap) / 1000000.0 AS longest_gap_seconds
FROM marked GROUP BY topic, "partition"
