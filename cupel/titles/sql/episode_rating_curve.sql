-- Episodes in viewing order with a five-episode moving mean.
SELECT *, row_number() OVER viewing AS sequence_no, avg(rating) OVER viewing AS moving_rating
FROM (${numbered_episodes})
WINDOW viewing AS (PARTITION BY series_id ORDER BY season, episode, episode_id ROWS 4 PRECEDING)
