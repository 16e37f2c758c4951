-- The interval between each table's successful loads, and its age at the newest load of all.
SELECT job_name, layer, table_name, loads, last_run, gap / 3600 AS interval_hours,
       age / 3600 AS age_hours, age > 3 * gap AS overdue
FROM (
  SELECT job_name, e.layer, e.table_name, count(*) AS loads, max(run_id) AS last_run,
         (max(started) - min(started)) / nullif(count(*) - 1, 0) AS gap,
         max(max(started)) OVER () - max(started) AS age
  FROM (SELECT *, epoch(try_strptime(run_id, '%Y%m%dT%H%M%SZ')) AS started FROM (${run_events}))
  WHERE e.event = 'layer' AND e.status = 'ok' AND started IS NOT NULL
  GROUP BY job_name, e.layer, e.table_name
)
