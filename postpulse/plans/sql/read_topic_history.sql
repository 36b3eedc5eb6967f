SELECT "partition", "offset", "timestamp" AS arrival, try(decode(key)) AS key,
       try(decode(value)) AS value
FROM post_records
