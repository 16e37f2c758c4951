-- The verdicts of a suite with four faulty checks, apart from their error texts.
SELECT unnest(range(1, 10))::INTEGER AS position,
       unnest(['not_empty', 'not_null', 'unique', 'is_sorted', 'range', 'max_null_fraction', 'not_null', 'unique', 'range']) AS rule,
       unnest([filled, false, distinct_ids, false, on_scale, false, voted, false, enough]) AS passed,
       unnest([false, true, false, true, false, true, false, true, false]) AS errored
FROM (
  SELECT count(*) > 0 AS filled, count(*) = count(DISTINCT [tconst]) AS distinct_ids,
         coalesce(min(rating) >= 0 AND max(rating) <= 10, false) AS on_scale,
         count(*) = count(votes) AS voted, coalesce(min(votes) >= 5, false) AS enough
  FROM (${typed_ratings})
)
