-- What typing loses in each numeric column.
WITH listed(table_name, column_name, texts) AS (
  SELECT 'title_episode', 'season_number', list(season_number) FROM title_episode
  UNION ALL SELECT 'title_episode', 'episode_number', list(episode_number) FROM title_episode
  UNION ALL SELECT 'title_ratings', 'num_votes', list(num_votes) FROM title_ratings
  UNION ALL SELECT 'title_ratings', 'average_rating', list(average_rating) FROM title_ratings
  UNION ALL SELECT 'title_basics', 'start_year', list(start_year) FROM title_basics
  UNION ALL SELECT 'title_basics', 'end_year', list(end_year) FROM title_basics
  UNION ALL SELECT 'title_basics', 'runtime_minutes', list(runtime_minutes) FROM title_basics
),
cells AS (
  SELECT *, if(column_name = 'average_rating', ${as_real(text)}, ${as_integer(text)}) AS number,
         CASE WHEN coalesce(text, '\N') = '\N' THEN 'missing' WHEN number IS NULL THEN 'lost' ELSE 'typed' END AS fate
  FROM (SELECT table_name, column_name, unnest(texts) AS text FROM listed)
)
SELECT table_name, column_name, count(*) FILTER (fate = 'missing') AS missing, count(*) FILTER (fate = 'lost') AS lost,
       count(*) FILTER (fate = 'typed') AS typed, count(*) FILTER (number <> ${as_real(text)}) AS truncated,
       (SELECT text FROM cells c WHERE c.column_name = l.column_name AND c.fate = 'lost'
        GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_lost_value
FROM listed l LEFT JOIN cells USING (table_name, column_name)
GROUP BY l.table_name, l.column_name
