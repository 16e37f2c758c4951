-- The ratings dump, typed.
SELECT tconst, ${as_real(average_rating)} AS rating, ${as_integer(num_votes)} AS votes
FROM title_ratings
