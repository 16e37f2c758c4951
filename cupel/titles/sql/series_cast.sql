-- The ten most frequent performers of each series.
WITH listed AS (SELECT *, count(*) OVER (PARTITION BY series_id) AS series_length FROM (${series_episodes})),
appearances AS (
  SELECT series_id, series_length, nconst AS person_id, count(DISTINCT episode_id) AS episodes
  FROM listed JOIN title_principals ON tconst = episode_id
  WHERE category IN ('actor', 'actress', 'self') AND nconst <> '\N'
  GROUP BY ALL
)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY episodes DESC, person_id)::INTEGER AS place,
       person_id, name, episodes, episodes / series_length AS episode_share
FROM appearances LEFT JOIN (${person_names}) ON nconst = person_id
QUALIFY place <= 10
