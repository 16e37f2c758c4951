-- One verdict per row of the measurement tables sizes, nulls, keys and spans.
SELECT layer, table_name, rule, column_name, passed, row_count, nulls, distinct_keys,
       observed_min::DOUBLE AS observed_min, observed_max::DOUBLE AS observed_max
FROM (
  SELECT *, 'not_empty' AS rule, row_count > 0 AS passed FROM sizes
  UNION ALL BY NAME SELECT *, 'not_null' AS rule, n.nulls = 0 AS passed FROM nulls n
  UNION ALL BY NAME SELECT *, 'unique' AS rule, row_count = distinct_keys AS passed FROM keys
  UNION ALL BY NAME
  SELECT *, 'range' AS rule, coalesce(observed_min >= low AND observed_max <= high, false) AS passed FROM spans
)
