-- The title job's checks over all series.
WITH episode AS (${typed_episodes}),
ratings AS (${typed_ratings}),
matched_basics AS (SELECT tconst AS title_id FROM title_basics WHERE tconst IN (SELECT tconst FROM title_episode)),
matched_crew AS (SELECT tconst AS episode_id FROM title_crew WHERE tconst IN (SELECT tconst FROM title_episode)),
seasons AS (SELECT DISTINCT series_id, season FROM episode JOIN ratings ON tconst = episode_id),
nulls(layer, table_name, column_name, nulls) AS (
  SELECT 'silver', 'episode', 'episode_id', count(*) - count(episode_id) FROM episode
  UNION ALL SELECT 'silver', 'episode', 'season', count(*) - count(season) FROM episode
  UNION ALL SELECT 'silver', 'episode', 'episode', count(*) - count(e.episode) FROM episode e
  UNION ALL SELECT 'silver', 'ratings', 'tconst', count(*) - count(tconst) FROM ratings
  UNION ALL SELECT 'silver', 'basics', 'title_id', count(*) - count(title_id) FROM matched_basics
  UNION ALL SELECT 'silver', 'crew', 'episode_id', count(*) - count(episode_id) FROM matched_crew
  UNION ALL SELECT 'gold', 'season_summary', 'season', count(*) - count(season) FROM seasons
),
sizes(layer, table_name, row_count) AS (
  SELECT 'bronze', 'episode', count(*) FROM title_episode
  UNION ALL SELECT 'gold', 'season_summary', count(*) FROM seasons
),
keys(layer, table_name, column_name, row_count, distinct_keys) AS (
  SELECT 'silver', 'episode', 'episode_id', count(*), count(DISTINCT [episode_id]) FROM episode
  UNION ALL SELECT 'silver', 'ratings', 'tconst', count(*), count(DISTINCT [tconst]) FROM ratings
),
spans(layer, table_name, column_name, low, high, observed_min, observed_max) AS (
  SELECT 'silver', 'episode', 'season', 1, 50, min(season), max(season) FROM episode
  UNION ALL SELECT 'silver', 'episode', 'episode', 1, 100, min(e.episode), max(e.episode) FROM episode e
  UNION ALL SELECT 'silver', 'ratings', 'average_rating', 0, 10, min(rating), max(rating) FROM ratings
)
${check_verdicts}
