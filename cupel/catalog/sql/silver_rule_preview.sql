-- The works that vanish or change when horror is blocked too, compared value by value.
WITH sides AS (
  SELECT *, 'old' AS side FROM (${works})
  UNION ALL
  SELECT *, 'new' FROM (${works_where(NOT coalesce(list_contains(r.genres, 'Horror'), false))})
),
stored AS (SELECT * EXCLUDE (file_path, position, ano_fatiamento, decade) FROM sides),
compared AS (
  SELECT kind, id, any_value(to_json(stored)) FILTER (side = 'old') AS old_row,
         any_value(to_json(stored)) FILTER (side = 'new') AS new_row
  FROM stored GROUP BY kind, id
)
SELECT kind, id, if(new_row IS NULL, 'delete', 'update') AS change_type,
       if(new_row IS NULL, NULL, array_to_string(changed, ',')) AS changed_columns
FROM (
  SELECT *, [name FOR name IN json_keys(old_row)
             IF name != 'side' AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)] AS changed
  FROM compared
)
WHERE len(changed) > 0
