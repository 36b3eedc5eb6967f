WITH {{sentiment_events}},
labelled AS (
  SELECT "partition", "offset", sentiment AS stored,
    len(list_intersect(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'),
      ['bonito', 'bueno', 'encanta', 'excelente', 'fantastico', 'fantástico', 'feliz', 'genial',
       'gran', 'hermoso', 'increible', 'increíble', 'maravilloso', 'mejor', 'perfecto'])) AS pos,
    len(list_intersect(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+'),
      ['aburrido', 'detesto', 'enojado', 'feo', 'furioso', 'horrible', 'mal', 'malo', 'molesto',
       'odio', 'peor', 'pesimo', 'pésimo', 'terrible', 'triste'])) AS neg
  FROM sentiment_events WHERE text IS NOT NULL
),
computed AS (
  SELECT *, CASE WHEN pos > neg THEN 'positivo' WHEN neg > pos THEN 'negativo'
                 ELSE 'neutro' END AS computed
  FROM labelled
)
SELECT "partition", "offset", stored, computed FROM computed
WHERE stored IS DISTINCT FROM computed
