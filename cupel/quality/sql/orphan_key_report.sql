-- Rows whose title or person has no master row.
WITH listed(table_name, column_name, ids) AS (
  SELECT 'title_episode', 'tconst', list(tconst) FROM title_episode
  UNION ALL SELECT 'title_episode', 'parent_tconst', list(parent_tconst) FROM title_episode
  UNION ALL SELECT 'title_ratings', 'tconst', list(tconst) FROM title_ratings
  UNION ALL SELECT 'title_crew', 'tconst', list(tconst) FROM title_crew
  UNION ALL SELECT 'title_principals', 'tconst', list(tconst) FROM title_principals
  UNION ALL SELECT 'title_principals', 'nconst', list(nconst) FROM title_principals
),
cells AS (
  SELECT *, coalesce(id, '\N') = '\N' AS missing,
         NOT missing AND NOT coalesce(
           if(column_name = 'nconst', id IN (SELECT nconst FROM name_basics), id IN (SELECT tconst FROM title_basics)), false
         ) AS orphan
  FROM (SELECT table_name, column_name, unnest(ids) AS id FROM listed)
)
SELECT table_name, column_name, count(missing) AS row_count, count(*) FILTER (missing) AS missing_keys,
       count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT id) FILTER (orphan) AS orphan_keys
FROM (SELECT table_name, column_name FROM listed) LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
