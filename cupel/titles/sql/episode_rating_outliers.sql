-- Episodes two or more points from their series' lower median.
WITH rated AS (
  SELECT series_id, episode_id, rating FROM (${series_episodes}) JOIN (${highest_ratings}) ON tconst = episode_id
),
medians AS (
  SELECT series_id, list_sort(list(rating))[(count(*) + 1) // 2] AS series_median
  FROM rated GROUP BY series_id HAVING count(*) >= 5
)
SELECT series_id, episode_id, rating, series_median, round(rating - series_median, 3) AS deviation
FROM rated JOIN medians USING (series_id)
WHERE abs(deviation) >= 2
