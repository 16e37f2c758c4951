-- The Silver anime table.
SELECT * EXCLUDE (kind, chapters, volumes, file_path, position, ano_fatiamento, decade)
FROM (${works}) WHERE kind = 'anime'
