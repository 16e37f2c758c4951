-- The extremes of the change feed against their bounds.
SELECT column_name, observed_min, observed_max, coalesce(passed, false) AS passed
FROM (
  SELECT 'average_rating', min(x), max(x), min(x) >= 0 AND max(x) <= 10
  FROM (SELECT ${as_real(average_rating)} AS x FROM rating_changes)
  UNION ALL
  SELECT 'num_votes', min(x), max(x), max(x) <= 100000000 FROM (SELECT ${as_integer(num_votes)} AS x FROM rating_changes)
  UNION ALL
  SELECT 'changed_at', epoch(min(changed_at)), epoch(max(changed_at)), min(changed_at) >= '2025-03-01' FROM rating_changes
  UNION ALL
  SELECT 'published_at', epoch(min(published_at)), epoch(max(published_at)), max(published_at) <= '2025-05-01' FROM rating_changes
) bounds(column_name, observed_min, observed_max, passed)
