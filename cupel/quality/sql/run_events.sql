-- Every event of every run report.
SELECT file_path, generate_subscripts(run_events, 1)::INTEGER AS event_no, job_name, run_id, unnest(run_events) AS e
FROM run_reports
