-- The catalogue job's checks.
WITH works AS (${works}),
kinds AS (SELECT unnest(['anime', 'manga']) AS kind),
silver AS (
  SELECT 'silver' AS layer, kind AS table_name, count(position) AS n, count(id) AS ids, count(DISTINCT id) AS distinct_ids,
         min(average_score) AS min_score, max(average_score) AS max_score, min(start_year) AS min_year,
         max(start_year) AS max_year, min(popularity) AS min_popularity, max(popularity) AS max_popularity
  FROM kinds LEFT JOIN works USING (kind) GROUP BY kind
),
sizes(layer, table_name, row_count) AS (
  SELECT 'bronze', 'anime', count(*) FROM anime_pages
  UNION ALL SELECT 'bronze', 'manga', count(*) FROM manga_pages
  UNION ALL SELECT 'gold', 'genre_stats', count(DISTINCT (kind, genre)) FROM (SELECT kind, unnest(genres) AS genre FROM works)
  UNION ALL SELECT 'gold', 'decade_stats', count(DISTINCT (kind, decade)) FROM works
),
nulls(layer, table_name, column_name, nulls) AS (SELECT layer, table_name, 'id', n - ids FROM silver),
keys(layer, table_name, column_name, row_count, distinct_keys) AS (SELECT layer, table_name, 'id', n, distinct_ids FROM silver),
spans(layer, table_name, column_name, low, high, observed_min, observed_max) AS (
  SELECT layer, table_name, 'average_score', 0, 100, min_score, max_score FROM silver
  UNION ALL SELECT layer, table_name, 'start_year', 1900, 2030, min_year, max_year FROM silver
  UNION ALL SELECT layer, table_name, 'popularity', 0, 10000000, min_popularity, max_popularity FROM silver
)
${check_verdicts}
