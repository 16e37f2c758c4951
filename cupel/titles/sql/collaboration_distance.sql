-- Degrees of separation from the house narrator.
WITH RECURSIVE credits AS (
  SELECT DISTINCT tconst, nconst FROM title_principals WHERE tconst <> '\N' AND nconst <> '\N'
),
reached(person, distance) USING KEY (person) AS (
  SELECT DISTINCT nconst, 0 FROM credits WHERE nconst = 'px0000001'
  UNION ALL
  SELECT DISTINCT nconst, distance + 1
  FROM (SELECT DISTINCT tconst, distance FROM reached JOIN credits ON nconst = person) JOIN credits USING (tconst)
  WHERE nconst NOT IN (SELECT person FROM recurring.reached)
)
SELECT nconst AS person_id, count(*) AS titles, min(distance) AS distance
FROM credits LEFT JOIN reached ON person = nconst
GROUP BY nconst
