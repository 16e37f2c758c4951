-- Sets of genres shared by at least five works and 1% of their kind.
WITH RECURSIVE tagged AS (SELECT kind, id, genre, average_score FROM (${work_genres})),
sizes AS (SELECT kind, count(*) AS all_works FROM (${works}) GROUP BY kind),
holders(kind, id, average_score, genres) AS (
  SELECT kind, id, average_score, []::VARCHAR[] FROM (${works})
  UNION ALL
  SELECT h.kind, h.id, h.average_score, list_append(genres, genre) AS grown
  FROM holders h JOIN tagged t USING (kind, id) JOIN sizes USING (kind)
  WHERE len(genres) = 0 OR genre > genres[-1]
  QUALIFY count(*) OVER (PARTITION BY h.kind, grown) >= greatest(5, all_works / 100)
)
SELECT kind, genres, count(*) AS items, avg(average_score) AS avg_score
FROM holders WHERE len(genres) > 0
GROUP BY kind, genres
