-- The share of nulls in five columns of the title master.
WITH measured(column_name, max_fraction, nulls, total) AS (
  SELECT 'start_year', 0.1::DOUBLE, count(*) - count(${as_integer(start_year)}), count(*) FROM title_basics
  UNION ALL SELECT 'end_year', 0.5, count(*) - count(${as_integer(end_year)}), count(*) FROM title_basics
  UNION ALL SELECT 'runtime_minutes', 0.4, count(*) - count(${as_integer(runtime_minutes)}), count(*) FROM title_basics
  UNION ALL SELECT 'primary_title', 0, count(*) - count(primary_title), count(*) FROM title_basics
  UNION ALL SELECT 'genres', 0.01, count(*) - count(genres), count(*) FROM title_basics
)
SELECT column_name, max_fraction, nulls,
       if(total = 0, 1, (2000000 * nulls + total) // (2 * total) / 1e6) AS null_fraction,
       if(total = 0, 1, nulls / total) <= max_fraction AS passed
FROM measured
