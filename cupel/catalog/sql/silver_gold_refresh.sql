-- Decades of the works that remain when horror is blocked too.
SELECT kind, decade, count(*) AS items, ${mean_score(average_score)} AS avg_score
FROM (${works_where(NOT coalesce(list_contains(r.genres, 'Horror'), false))})
GROUP BY kind, decade
