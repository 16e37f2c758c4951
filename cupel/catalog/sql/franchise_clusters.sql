-- Works grouped by the transitive closure of shared titles.
WITH RECURSIVE works AS (SELECT *, {'kind': kind, 'id': id} AS work FROM (${works})),
titled AS (
  SELECT * FROM (SELECT work, lower(trim(unnest([title_romaji, title_english, title_native]), ' ')) AS title FROM works)
  WHERE title NOT IN ('', 'untitled')
),
links AS (SELECT DISTINCT a.work AS a, b.work AS b FROM titled a JOIN titled b USING (title)),
reach(work, other) AS (
  SELECT work, work FROM works
  UNION
  SELECT work, b FROM reach JOIN links ON a = other
)
SELECT work.kind, work.id, min(other).kind AS root_kind, min(other).id AS root_id, count(*) AS members
FROM reach
GROUP BY work
