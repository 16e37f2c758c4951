-- Works by kind, decade and format with subtotals.
SELECT (3 - grouping(kind) - grouping(decade) - grouping(format))::INTEGER AS depth, kind, decade, format,
       count(*) AS items, count(*) FILTER (popularity >= 1000) AS popular_items,
       ${mean_score(average_score)} AS avg_score
FROM (${works})
GROUP BY ROLLUP (kind, decade, format)
HAVING count(*) > 0
