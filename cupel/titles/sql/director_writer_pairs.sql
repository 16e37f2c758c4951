-- Directors and writers with two or more titles together.
SELECT director_id, writer_id, count(*) AS titles, count(rating) AS rated_titles, avg(rating) AS avg_rating
FROM (${collaborations}) LEFT JOIN (${highest_ratings}) USING (tconst)
WHERE tconst IS NOT NULL
GROUP BY director_id, writer_id
HAVING count(*) >= 2
