-- Anime per length bucket, with an exact median.
SELECT coalesce(label, if(episodes IS NULL, 'sem_info', '53+')) AS bucket, count(*) AS items,
       ${mean_score(average_score)} AS avg_score, quantile_disc(average_score, 0.5) AS median_score
FROM (${works})
LEFT JOIN (VALUES ('1', 1, 1), ('2-12', 2, 12), ('13-24', 13, 24), ('25-52', 25, 52)) buckets(label, low, high)
  ON episodes BETWEEN low AND high
WHERE kind = 'anime'
GROUP BY bucket
