-- Every rated episode with its title.
SELECT series_id, episode_id, season, episode, b.primary_title AS title, rating, votes
FROM (${typed_episodes}) e
JOIN (${typed_ratings}) r ON r.tconst = e.episode_id
LEFT JOIN title_basics b ON b.tconst = e.episode_id
