-- The writes of a full run and of a Gold refresh, apart from their durations.
WITH works AS (${works}),
writes(layer, table_name, row_count) AS (
  SELECT 'bronze', 'anime', count(*) FROM anime_pages
  UNION ALL SELECT 'bronze', 'manga', count(*) FROM manga_pages
  UNION ALL SELECT 'silver', 'anime', count(*) FROM works WHERE kind = 'anime'
  UNION ALL SELECT 'silver', 'manga', count(*) FROM works WHERE kind = 'manga'
  UNION ALL SELECT 'gold', 'decade_stats', count(DISTINCT (kind, decade)) FROM works
  UNION ALL SELECT 'gold', 'format_stats', count(DISTINCT (kind, format)) FROM works
)
SELECT 'catalog' AS job_name, '20250701T000000Z' AS run_id, *, 'ok' AS status FROM writes
UNION ALL
SELECT 'catalog', '20250702T000000Z', *, 'ok' FROM writes WHERE layer = 'gold'
