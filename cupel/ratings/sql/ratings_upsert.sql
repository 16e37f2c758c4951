-- The ratings dump with every title's last change applied.
WITH changed AS (${last_changes}),
dump AS (SELECT tconst, if(r.rating BETWEEN 0 AND 10, r.rating, NULL) AS rating, votes FROM (${typed_ratings}) r)
SELECT tconst, rating, votes, changed_at FROM changed WHERE op = 'upsert'
UNION ALL
SELECT tconst, rating, votes, NULL FROM dump ANTI JOIN changed USING (tconst) WHERE tconst IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY votes DESC NULLS LAST, rating DESC NULLS LAST) = 1
