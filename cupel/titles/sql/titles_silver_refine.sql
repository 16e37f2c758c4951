-- One typed row per non-adult title.
SELECT title_id, title_type, title, start_year, runtime_minutes,
       string_split(nullif(genre_text, '\N'), ',') AS genres
FROM (
  SELECT tconst AS title_id, title_type, primary_title AS title, genres AS genre_text,
         ${as_integer(b.start_year)} AS start_year, ${as_integer(b.runtime_minutes)} AS runtime_minutes
  FROM title_basics b
  WHERE tconst IS NOT NULL AND ${as_integer(is_adult)} = 0
)
QUALIFY row_number() OVER (
  PARTITION BY title_id
  ORDER BY title NULLS LAST, title_type NULLS LAST, start_year NULLS LAST, runtime_minutes NULLS LAST, genre_text NULLS LAST
) = 1
