-- The last of the two deliveries that passes the gate.
WITH deliveries AS (
  SELECT *, 1 AS delivery FROM (${typed_ratings})
  UNION ALL
  SELECT tconst, ${as_real(average_rating)}, ${as_integer(num_votes)}, 2 FROM rating_changes
),
passing AS (
  SELECT delivery FROM deliveries GROUP BY delivery
  HAVING count(*) = count(DISTINCT tconst) AND min(rating) >= 0 AND max(rating) <= 10
)
SELECT * FROM deliveries WHERE delivery = (SELECT max(delivery) FROM passing)
