-- Each season against the one before and against the run so far.
SELECT series_id, season, count(*) AS episodes, avg(rating) AS avg_rating,
       lag(season) OVER run AS previous_season, lag(avg(rating)) OVER run AS previous_avg_rating,
       sum(sum(rating)) OVER run / sum(count(*)) OVER run AS running_avg_rating
FROM (${numbered_episodes})
GROUP BY series_id, season
WINDOW run AS (PARTITION BY series_id ORDER BY season)
