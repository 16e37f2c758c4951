-- The columns of the title dumps whose values mostly occur in a nearly unique column.
WITH cells AS (
  SELECT 'title_basics.' || name AS col, value FROM (UNPIVOT title_basics ON COLUMNS(*))
  UNION ALL SELECT 'title_episode.' || name, value FROM (UNPIVOT title_episode ON COLUMNS(*))
  UNION ALL SELECT 'title_ratings.' || name, value FROM (UNPIVOT title_ratings ON COLUMNS(*))
  UNION ALL SELECT 'title_crew.' || name, value FROM (UNPIVOT title_crew ON COLUMNS(*))
  UNION ALL SELECT 'title_principals.' || name, value FROM (UNPIVOT title_principals ON COLUMNS(*))
  UNION ALL SELECT 'name_basics.' || name, value FROM (UNPIVOT name_basics ON COLUMNS(*))
),
counts AS (SELECT col, value, count(*) AS n FROM cells WHERE value <> '\N' GROUP BY col, value),
sizes AS (SELECT col, count(*) AS distinct_values, count(*) / sum(n) AS uniqueness FROM counts GROUP BY col)
SELECT a.col AS referring, b.col AS referenced, distinct_values, count(*) AS matched_values,
       count(*) / distinct_values AS containment,
       rank() OVER (PARTITION BY list_sort([a.col, b.col]) ORDER BY count(*) / distinct_values DESC, a.col) = 1 AS preferred
FROM counts a JOIN sizes USING (col) JOIN counts b ON a.value = b.value AND a.col <> b.col
WHERE b.col IN (SELECT col FROM sizes WHERE uniqueness >= 0.9)
GROUP BY a.col, b.col, distinct_values
HAVING containment >= 0.8
