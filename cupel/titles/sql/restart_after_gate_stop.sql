-- Season lengths after the repair, and whether the unrepaired episodes pass their gate.
WITH episodes AS (
  SELECT *, coalesce(episode_id IS NOT NULL AND season BETWEEN 1 AND 50 AND episode BETWEEN 1 AND 100, false) AS sound
  FROM (${typed_episodes})
),
repaired AS (
  SELECT * FROM episodes WHERE sound
  QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY season, episode, series_id NULLS FIRST) = 1
)
SELECT series_id, season, count(*) AS episodes, max(episode) AS last_episode,
       (SELECT if(bool_and(sound) AND count(*) = count(DISTINCT episode_id), 'completed', 'stopped') FROM episodes) AS first_run
FROM repaired
GROUP BY series_id, season
