-- The people credited on the featured series' episodes.
SELECT nconst, primary_name, birth_year, primary_profession
FROM name_basics
WHERE nconst IN (
  SELECT nconst FROM title_principals
  WHERE tconst IN (SELECT tconst FROM title_episode WHERE parent_tconst = 'tx0000001')
)
