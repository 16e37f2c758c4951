-- Correlation and slope of score on log popularity.
SELECT kind, decade, items, if(varies, round(r, 6), NULL) AS correlation, if(varies, round(b, 6), NULL) AS slope
FROM (
  SELECT kind, decade, count(*) AS items, corr(average_score, ln(popularity)) AS r,
         regr_slope(average_score, ln(popularity)) AS b,
         count(DISTINCT average_score) > 1 AND count(DISTINCT popularity) > 1 AS varies
  FROM (${works}) WHERE average_score IS NOT NULL AND popularity >= 1
  GROUP BY kind, decade
)
