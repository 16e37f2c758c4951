-- Each episode row once per Silver check that it breaks.
SELECT * FROM (
  SELECT * EXCLUDE (copies), unnest([
    if(episode_id IS NULL, 'not_null(episode_id)', NULL),
    if(season IS NULL, 'not_null(season)', NULL),
    if(episode IS NULL, 'not_null(episode)', NULL),
    if(copies > 1, 'unique(episode_id)', NULL),
    if(season NOT BETWEEN 1 AND 50, 'range(season)', NULL),
    if(episode NOT BETWEEN 1 AND 100, 'range(episode)', NULL)
  ]) AS broken_check
  FROM (SELECT *, count(*) OVER (PARTITION BY episode_id) AS copies FROM (${typed_episodes}))
)
WHERE broken_check IS NOT NULL
