-- Every element of every page, with its kind and origin.
SELECT 'anime' AS kind, file_path, coletado_utc, ano_fatiamento, generate_subscripts(data, 1) AS position, unnest(data) AS r
FROM anime_pages
UNION ALL BY NAME
SELECT 'manga' AS kind, file_path, coletado_utc, ano_fatiamento, generate_subscripts(data, 1) AS position, unnest(data) AS r
FROM manga_pages
