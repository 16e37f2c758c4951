-- The summary per series, recomputed from all changes.
SELECT series_id, count(*) AS live_episodes, avg(rating) AS avg_rating, sum(votes)::BIGINT AS total_votes
FROM (${series_episodes}) JOIN (${last_changes}) ON tconst = episode_id
WHERE op = 'upsert'
GROUP BY series_id
