-- Rows and distinct keys of the large raw tables.
SELECT *, row_count = distinct_keys AS passed
FROM (
  SELECT 'title_principals', 'tconst,ordering', count(*), count(DISTINCT [tconst, ordering]) FROM title_principals
  UNION ALL
  SELECT 'title_principals', 'tconst,nconst,category', count(*), count(DISTINCT [tconst, nconst, category]) FROM title_principals
  UNION ALL
  SELECT 'title_episode', 'parent_tconst,season_number,episode_number', count(*),
         count(DISTINCT [parent_tconst, season_number, episode_number]) FROM title_episode
  UNION ALL
  SELECT 'title_ratings', 'tconst', count(*), count(DISTINCT [tconst]) FROM title_ratings
) keys(table_name, key_columns, row_count, distinct_keys)
