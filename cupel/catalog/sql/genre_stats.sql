-- Works per kind and genre element, with exact medians.
SELECT kind, genre, count(*) AS items, ${mean_score(average_score)} AS avg_score,
       quantile_disc(average_score, 0.5) AS median_score, quantile_disc(popularity, 0.5) AS median_popularity,
       count(*) FILTER (popularity >= 1000) AS popular_items
FROM (SELECT *, unnest(genres) AS genre FROM (${works}))
GROUP BY kind, genre
