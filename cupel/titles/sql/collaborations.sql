-- Each director with each other person who wrote for them on a title.
SELECT DISTINCT tconst, director_id, writer_id
FROM (SELECT tconst, director_id, unnest(${id_list(writers)}) AS writer_id
      FROM (SELECT tconst, writers, unnest(${id_list(directors)}) AS director_id FROM title_crew))
WHERE director_id <> writer_id
