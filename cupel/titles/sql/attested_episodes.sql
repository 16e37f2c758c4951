-- Episodes with the rating that most people voted on.
SELECT series_id, episode_id, rating, votes
FROM (${series_episodes}) JOIN (${typed_ratings}) ON tconst = episode_id
WHERE rating BETWEEN 0 AND 10 AND votes > 0
QUALIFY row_number() OVER (PARTITION BY series_id, episode_id ORDER BY votes DESC, rating DESC) = 1
