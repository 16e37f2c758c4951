-- The Silver manga table.
SELECT * EXCLUDE (kind, season, season_year, episodes, duration, file_path, position, ano_fatiamento, decade)
FROM (${works}) WHERE kind = 'manga'
