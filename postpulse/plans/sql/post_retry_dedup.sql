SELECT "partition", "offset", try(decode(key)) AS key, try(decode(value)) AS value
FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM post_records
) WHERE rn = 1
