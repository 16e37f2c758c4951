-- The stretches of numbers missing from each season.
SELECT series_id, season, lag(episode, 1, 0) OVER numbering + 1 AS gap_from, episode - 1 AS gap_to,
       gap_to - gap_from + 1 AS missing_episodes
FROM (SELECT DISTINCT series_id, season, episode FROM (${typed_episodes})
      WHERE series_id <> '\N' AND season >= 1 AND episode >= 1)
WINDOW numbering AS (PARTITION BY series_id, season ORDER BY episode)
QUALIFY gap_from <= gap_to
