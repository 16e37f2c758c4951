-- The works of the pages that remain when slices with a later page keep only their later pages.
WITH pages AS (
  SELECT kind, file_path, ano_fatiamento, coalesce(coletado_utc >= '2025-06-01', false) AS later
  FROM (SELECT 'anime' AS kind, * EXCLUDE (data) FROM anime_pages
        UNION ALL SELECT 'manga', * EXCLUDE (data) FROM manga_pages)),
stored AS (
  SELECT kind, file_path, count(*) OVER (PARTITION BY kind, ano_fatiamento, later) AS slice_pages
  FROM pages QUALIFY later = bool_or(later) OVER (PARTITION BY kind, ano_fatiamento))
SELECT kind, id, start_year, average_score, popularity, ano_fatiamento, file_path, slice_pages
FROM (${works_where(kind || file_path IN (SELECT s.kind || s.file_path FROM stored s))})
JOIN stored USING (kind, file_path)
