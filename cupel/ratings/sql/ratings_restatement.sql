-- Each title's last change before April, among all changes and among those published by then.
WITH happened AS (SELECT * FROM (${valid_changes}) WHERE changed_at <= '2025-04-01'),
actual AS (
  FROM happened
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'upsert'
),
known AS (
  FROM happened WHERE change_id IN (SELECT change_id FROM rating_changes WHERE published_at <= '2025-04-01')
  QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1 AND op = 'upsert'
)
SELECT tconst, known.op IS NOT NULL AS known_live, known.rating AS known_rating,
       actual.op IS NOT NULL AS actual_live, actual.rating AS actual_rating,
       known_live != actual_live OR known_rating IS DISTINCT FROM actual_rating AS restated
FROM known FULL JOIN actual USING (tconst)
