-- A profile of every column of the title master.
WITH cells AS (FROM title_basics UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
tops AS (
  SELECT column_name, value AS top_value, count(*) AS top_count FROM cells WHERE value <> '\N' GROUP BY column_name, value
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT column_name, count(c.column_name) AS row_count, count(c.column_name) - count(value) AS nulls,
       count(*) FILTER (value = '\N') AS markers, count(DISTINCT nullif(value, '\N')) AS distinct_values,
       min(nullif(value, '\N')) AS min_value, max(nullif(value, '\N')) AS max_value,
       max(length(nullif(value, '\N')))::INTEGER AS max_length, top_value, top_count
FROM (SELECT column_name FROM (DESCRIBE title_basics)) LEFT JOIN cells c USING (column_name) LEFT JOIN tops USING (column_name)
GROUP BY column_name, top_value, top_count
