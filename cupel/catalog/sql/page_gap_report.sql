-- Lost, repeated and empty pages per collector run and year slice.
WITH pages AS (
  SELECT 'anime' AS kind, fonte, ano_fatiamento, pagina, page_info.last_page, len(data) AS records FROM anime_pages
  UNION ALL
  SELECT 'manga', fonte, ano_fatiamento, pagina, page_info.last_page, len(data) FROM manga_pages
),
collections AS (
  SELECT kind, fonte, ano_fatiamento, count(*) AS files, max(greatest(pagina, last_page)) AS expected_pages,
         list(DISTINCT pagina) AS present, count(*) FILTER (coalesce(records, 0) = 0) AS empty_files
  FROM pages WHERE pagina >= 1 GROUP BY kind, fonte, ano_fatiamento
)
SELECT kind, fonte, ano_fatiamento, files, expected_pages, expected_pages - len(present) AS missing_pages,
       list_min([n FOR n IN range(1, len(present) + 2) IF n <= expected_pages AND NOT list_contains(present, n)])::INTEGER AS first_missing,
       files - len(present) AS repeated_files, empty_files
FROM collections
