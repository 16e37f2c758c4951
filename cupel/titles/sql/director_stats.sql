-- Episode directors with their names and ratings.
SELECT director_id, name, count(*) AS episodes, count(rating) AS rated_episodes,
       count(DISTINCT series_id) AS series_count, avg(rating) AS avg_rating, max(rating) AS best_rating
FROM (SELECT DISTINCT * FROM (SELECT tconst AS episode_id, unnest(${id_list(directors)}) AS director_id FROM title_crew))
JOIN (${series_episodes}) USING (episode_id)
LEFT JOIN (${highest_ratings}) ON tconst = episode_id
LEFT JOIN (${person_names}) ON nconst = director_id
GROUP BY director_id, name
