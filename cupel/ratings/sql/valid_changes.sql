-- Each valid change once, typed.
SELECT DISTINCT change_id, tconst, op, changed_at,
       if(${as_real(average_rating)} BETWEEN 0 AND 10, ${as_real(average_rating)}, NULL) AS rating,
       ${as_integer(num_votes)} AS votes
FROM rating_changes
WHERE tconst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
