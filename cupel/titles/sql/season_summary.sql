-- Ratings per series and season, with an exact median.
SELECT series_id, season, count(*) AS episodes,
       coalesce(round(TRY_CAST(avg(rating) AS DECIMAL(38, 9)), 3)::DOUBLE, avg(rating)) AS avg_rating,
       round(quantile_disc(rating, 0.5), 3) AS median_rating,
       sum(votes)::BIGINT AS total_votes
FROM (${typed_episodes}) JOIN (${typed_ratings}) ON tconst = episode_id
GROUP BY series_id, season
