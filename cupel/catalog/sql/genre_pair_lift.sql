-- Lift and mean scores of genre pairs.
WITH tagged AS (${work_genres}),
singles AS (SELECT kind, genre, count(*) AS n, avg(average_score) AS score FROM tagged GROUP BY ALL),
pairs AS (
  SELECT kind, a.genre AS genre_a, b.genre AS genre_b, count(*) AS items, avg(a.average_score) AS pair_score
  FROM tagged a JOIN tagged b USING (kind, id) WHERE a.genre < b.genre GROUP BY ALL
)
SELECT p.kind, genre_a, genre_b, items, items * all_works / (a.n * b.n) AS lift, pair_score,
       a.score AS score_a, b.score AS score_b
FROM pairs p
JOIN (SELECT kind, count(*) AS all_works FROM (${works}) GROUP BY kind) k ON k.kind = p.kind
JOIN singles a ON a.kind = p.kind AND a.genre = genre_a
JOIN singles b ON b.kind = p.kind AND b.genre = genre_b
