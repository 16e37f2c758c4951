-- Rated episodes under their smallest complete numbering.
SELECT series_id, episode_id, season, episode, rating
FROM (${typed_episodes}) JOIN (${highest_ratings}) ON tconst = episode_id
WHERE series_id <> '\N' AND episode_id <> '\N' AND season IS NOT NULL AND episode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, episode_id ORDER BY season, episode) = 1
