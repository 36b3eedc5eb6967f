post_raw AS (
  SELECT "partition", "offset", "timestamp" AS arrival, key, value,
         try(decode(value)) AS v
  FROM post_records
),
post_obj AS (
  SELECT *, CASE WHEN try(json_type(v)) = 'OBJECT' THEN v END AS j FROM post_raw
),
posts AS (
  SELECT "partition", "offset", arrival, key, value,
         j->>'$.user' AS "user", j->>'$.text' AS text, j->>'$.hashtag' AS hashtag,
         j->>'$.likes' AS likes, j->>'$.timestamp' AS ts_text,
         j->>'$.sensitive' AS sensitive
  FROM post_obj
),
posts_parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(likes, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS INTEGER) AS like_count,
    TRY_CAST(regexp_extract(ts_text, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)(\.[0-9]+)?[ \t\n\x0B\f\r]*$', 1) AS BIGINT) AS ts_millis
  FROM posts
),
posts_timed AS (
  SELECT *,
    CASE WHEN (ts_millis - ts_millis % 1000) // 1000 BETWEEN -62135596800 AND 253402300799
         THEN to_timestamp((ts_millis - ts_millis % 1000) // 1000) END AS event_time,
    CASE WHEN (ts_millis - ts_millis % 1000) // 1000 BETWEEN -62135596800 AND 253402300799
         THEN (ts_millis - ts_millis % 1000) // 1000 END AS event_secs
  FROM posts_parsed
),
posts_labelled AS (
  SELECT *,
    len(list_intersect(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'),
      ['bonito', 'bueno', 'encanta', 'excelente', 'fantastico', 'fantástico', 'feliz', 'genial',
       'gran', 'hermoso', 'increible', 'increíble', 'maravilloso', 'mejor', 'perfecto'])) AS pos,
    len(list_intersect(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'),
      ['aburrido', 'detesto', 'enojado', 'feo', 'furioso', 'horrible', 'mal', 'malo', 'molesto',
       'odio', 'peor', 'pesimo', 'pésimo', 'terrible', 'triste'])) AS neg,
    (contains(lower(text), 'depresion grave') OR contains(lower(text), 'fin de todo')
     OR contains(lower(text), 'hacerme daño') OR contains(lower(text), 'me quiero morir')
     OR contains(lower(text), 'no quiero vivir') OR contains(lower(text), 'no vale la pena vivir')
     OR contains(lower(text), 'quiero morir') OR contains(lower(text), 'suicidio')) AS phrase
  FROM posts_timed
),
posts_full AS (
  SELECT *,
    CASE WHEN text IS NULL THEN NULL WHEN pos > neg THEN 'positivo'
         WHEN neg > pos THEN 'negativo' ELSE 'neutro' END AS sentiment,
    (text IS NOT NULL AND (coalesce(sensitive, 'false') = 'true' OR phrase)) AS is_alert
  FROM posts_labelled
)
