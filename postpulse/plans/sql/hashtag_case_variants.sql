WITH {{decoded_posts}},
norm AS (
  SELECT regexp_replace(lower(hashtag), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS normalized,
         hashtag
  FROM posts WHERE hashtag IS NOT NULL
)
SELECT normalized, list_sort(list(DISTINCT hashtag)) AS spellings, count(*) AS posts
FROM norm GROUP BY normalized HAVING count(DISTINCT hashtag) >= 2
