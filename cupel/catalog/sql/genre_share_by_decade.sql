-- Each genre's share and rank per decade, and its share ten years earlier.
WITH decades AS (SELECT kind, decade, count(*) AS n FROM (${works}) GROUP BY ALL),
shares AS (
  SELECT kind, decade, genre, count(*) AS items, count(*) / n AS share
  FROM (${work_genres}) JOIN decades USING (kind, decade) GROUP BY kind, decade, genre, n
)
SELECT s.*, rank() OVER (PARTITION BY s.kind, s.decade ORDER BY s.items DESC)::INTEGER AS genre_rank,
       if(d.n IS NULL, NULL, coalesce(p.share, 0)) AS previous_share
FROM shares s
LEFT JOIN decades d ON d.kind = s.kind AND d.decade = s.decade - 10
LEFT JOIN shares p ON p.kind = s.kind AND p.decade = s.decade - 10 AND p.genre = s.genre
