-- Each title's highest rating on the scale.
SELECT tconst, max(rating) AS rating
FROM (${typed_ratings})
WHERE rating BETWEEN 0 AND 10
GROUP BY tconst
