-- Ten iterations of PageRank over the director and writer network.
WITH RECURSIVE pairs AS (${collaborations}),
links AS (SELECT director_id AS a, writer_id AS b FROM pairs UNION SELECT writer_id, director_id FROM pairs),
ranks(iteration, person_id, partners, influence) AS (
  SELECT 0, a, count(*), 1.0::DOUBLE FROM links GROUP BY a
  UNION ALL
  SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(influence / partners)
  FROM ranks JOIN links ON a = person_id
  WHERE iteration < 10
  GROUP BY iteration, b
)
SELECT person_id, partners, influence FROM ranks WHERE iteration = 10
