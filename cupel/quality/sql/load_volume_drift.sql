-- Each reported write against the one before it.
SELECT *, row_count / nullif(previous_rows, 0) AS ratio,
       CASE WHEN previous_rows IS NULL THEN 'first' WHEN 2 * row_count < previous_rows THEN 'drop'
            WHEN 2 * row_count > 3 * previous_rows THEN 'jump' ELSE 'steady' END AS verdict
FROM (
  SELECT file_path, event_no, job_name, e.layer, e.table_name, run_id, e.row_count,
         lag(e.row_count) OVER (PARTITION BY job_name, e.layer, e.table_name ORDER BY run_id, file_path, event_no) AS previous_rows
  FROM (${run_events}) WHERE e.event = 'layer' AND e.row_count IS NOT NULL
)
