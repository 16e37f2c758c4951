-- Eight checks on strictly typed titles. -1 stands for a value whose reading raises an error.
WITH strict AS (
  SELECT tconst, CASE WHEN regexp_full_match(COLUMNS('is_adult|_year|_minutes'), '[0-9]{1,9}')
                      THEN TRY_CAST(COLUMNS('is_adult|_year|_minutes') AS INTEGER)
                      WHEN COLUMNS('is_adult|_year|_minutes') <> '\N' THEN -1 END
  FROM title_basics),
checks AS (
  SELECT unnest(range(1, 9))::INTEGER AS position,
         unnest(['not_empty', 'range', 'not_null', 'range', 'max_null_fraction', 'unique', 'unique', 'range']) AS rule,
         coalesce(unnest([0, min(start_year), 0, min(is_adult), min(runtime_minutes), min(start_year), 0,
                          min(end_year)]) < 0, false) AS errored,
         unnest([count(*), max(start_year), count(*) - count(tconst), max(is_adult),
                 coalesce(avg((runtime_minutes IS NULL)::INTEGER), 1), count(DISTINCT (tconst, start_year)),
                 count(DISTINCT [tconst]), max(end_year)]) AS value,
         unnest([count(*) > 0, min(start_year) >= 1900 AND max(start_year) <= 2030, count(*) = count(tconst),
                 max(is_adult) <= 1, avg((runtime_minutes IS NULL)::INTEGER) <= 0.4,
                 count(*) = count(DISTINCT (tconst, start_year)), count(*) = count(DISTINCT [tconst]),
                 min(end_year) >= 1900 AND max(end_year) <= 2030]) AS holds
  FROM strict)
SELECT position, rule, NOT errored AND holds IS TRUE AS passed, errored, if(errored, NULL, value) AS measured
FROM checks
