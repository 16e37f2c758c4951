-- The writes and checks of all run reports.
WITH events AS (${run_events}),
checks AS (
  SELECT *, if(json_valid(c.detail), c.detail, NULL) AS detail
  FROM (SELECT *, generate_subscripts(e.checks, 1)::INTEGER AS check_no, unnest(e.checks) AS c FROM events WHERE e.event = 'quality')
)
SELECT file_path, event_no, 0 AS check_no, job_name, run_id, e.layer, e.table_name, e.row_count, e.seconds, e.status
FROM events WHERE e.event = 'layer'
UNION ALL BY NAME
SELECT file_path, event_no, check_no, job_name, run_id, e.layer, e.table_name, c.rule, c.passed,
       detail ->> '$.column' AS column_name, detail ->> '$.error' AS error
FROM checks
