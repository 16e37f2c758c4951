-- Differences between the first and the second collection.
WITH revisited AS (
  SELECT 'anime' AS kind, ano_fatiamento FROM anime_pages WHERE coletado_utc >= '2025-06-01'
  UNION SELECT 'manga', ano_fatiamento FROM manga_pages WHERE coletado_utc >= '2025-06-01'
)
SELECT kind, id,
       CASE WHEN o.position IS NULL THEN 'insert'
            WHEN n.position IS NULL THEN
              if(EXISTS (SELECT 1 FROM revisited v WHERE v.kind = o.kind AND v.ano_fatiamento = o.ano_fatiamento), 'delete', NULL)
            WHEN (o.average_score, o.popularity, o.genres) IS DISTINCT FROM (n.average_score, n.popularity, n.genres) THEN 'update'
       END AS change_type,
       o.average_score AS old_score, n.average_score AS new_score,
       o.popularity AS old_popularity, n.popularity AS new_popularity
FROM (${works_where(coletado_utc IS NULL OR coletado_utc < '2025-06-01')}) o
FULL JOIN (${works_where(coletado_utc >= '2025-06-01')}) n USING (kind, id)
WHERE change_type IS NOT NULL
