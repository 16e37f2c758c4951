-- The episode dump, renamed and typed.
SELECT tconst AS episode_id, parent_tconst AS series_id,
       ${as_integer(season_number)} AS season, ${as_integer(episode_number)} AS episode
FROM title_episode
