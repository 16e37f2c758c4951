-- Each title's successive ratings and their periods.
WITH settled AS (
  SELECT tconst, changed_at, op, if(op = 'upsert', rating, NULL) AS rating FROM (${valid_changes})
  QUALIFY row_number() OVER (PARTITION BY tconst, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
  SELECT * FROM settled
  WINDOW title AS (PARTITION BY tconst ORDER BY changed_at)
  QUALIFY op <> lag(op, 1, 'delete') OVER title OR rating IS DISTINCT FROM lag(rating) OVER title
)
SELECT tconst, count(*) FILTER (op = 'upsert') OVER title AS version_no, rating, changed_at AS valid_from,
       lead(changed_at) OVER title AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW title AS (PARTITION BY tconst ORDER BY changed_at)
QUALIFY op = 'upsert'
