-- The ten best-scored popular works per kind and genre.
SELECT kind, genre,
       row_number() OVER (PARTITION BY kind, genre ORDER BY average_score DESC, popularity DESC, id)::INTEGER AS place,
       id, title_romaji AS title, average_score, popularity
FROM (${work_genres})
WHERE average_score IS NOT NULL AND popularity >= 1000
QUALIFY place <= 10
