-- The distinct episodes of each series.
SELECT DISTINCT parent_tconst AS series_id, tconst AS episode_id
FROM title_episode
WHERE parent_tconst <> '\N' AND tconst <> '\N'
