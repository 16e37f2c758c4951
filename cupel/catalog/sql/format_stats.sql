-- Works per kind and format, with an exact median.
SELECT kind, format, count(*) AS items, ${mean_score(average_score)} AS avg_score,
       quantile_disc(average_score, 0.5) AS median_score
FROM (${works})
GROUP BY kind, format
