-- Each anime adapted from a manga with its most popular earlier namesake.
WITH works AS (SELECT *, nullif(lower(trim(title_romaji, ' ')), '') AS title FROM (${works}))
SELECT a.id AS anime_id, count(m.id) OVER (PARTITION BY a.id) AS candidates, m.id AS manga_id,
       a.average_score AS anime_score, m.average_score AS manga_score,
       a.start_year::BIGINT - m.start_year AS years_between
FROM works a LEFT JOIN works m ON m.kind = 'manga' AND m.title = a.title AND m.start_year <= a.start_year
WHERE a.kind = 'anime' AND a.source = 'MANGA'
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY m.popularity DESC NULLS LAST, m.id) = 1
