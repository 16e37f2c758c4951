-- The three best-rated episodes of each series.
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY rating DESC, votes DESC, episode_id)::INTEGER AS place,
       episode_id,
       (SELECT min(primary_title) FROM title_basics WHERE tconst = episode_id AND primary_title <> '\N') AS title,
       rating, votes
FROM (${attested_episodes})
QUALIFY place <= 3
