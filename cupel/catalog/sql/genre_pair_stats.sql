-- Occurrences of two genres in one list, with an exact median.
SELECT kind, genre_a, genre_b, count(*) AS items, quantile_disc(average_score, 0.5) AS median_score
FROM (SELECT *, unnest(genres) AS genre_b FROM (SELECT *, unnest(genres) AS genre_a FROM (${works})))
WHERE genre_a < genre_b
GROUP BY kind, genre_a, genre_b
