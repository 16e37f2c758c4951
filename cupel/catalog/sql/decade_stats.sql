-- Works per kind and decade, with exact medians.
SELECT kind, decade, count(*) AS items, ${mean_score(average_score)} AS avg_score,
       quantile_disc(average_score, 0.5) AS median_score, quantile_disc(popularity, 0.5) AS median_popularity
FROM (${works})
GROUP BY kind, decade
