-- Failures and streaks, read off each table's gates written as a string of F and P.
SELECT job_name, layer, table_name, length(record) AS gates, length(replace(record, 'P', '')) AS failed_gates,
       list_max([length(streak) FOR streak IN string_split(record, 'P')]) AS longest_streak,
       length(string_split(record, 'P')[-1]) AS current_streak, last_failed_run
FROM (
  SELECT job_name, e.layer, e.table_name, max(run_id) FILTER (failed) AS last_failed_run,
         string_agg(if(failed, 'F', 'P'), '' ORDER BY run_id, file_path, event_no) AS record
  FROM (SELECT *, coalesce(len([c FOR c IN e.checks IF NOT c.passed]) > 0, false) AS failed FROM (${run_events}))
  WHERE e.event = 'quality'
  GROUP BY job_name, e.layer, e.table_name
)
