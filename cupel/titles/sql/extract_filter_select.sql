-- The extracted films and series, apart from their load time.
SELECT tconst, primary_title AS title, start_year, genres, 'title.basics.tsv.gz' AS source_file
FROM title_basics
WHERE title_type IN ('movie', 'tvSeries') AND is_adult = '0'
