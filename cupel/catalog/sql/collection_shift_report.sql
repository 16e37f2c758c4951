-- The value shares of the second collection against those of the same year slices before.
WITH pages AS (
  SELECT 'anime' AS kind, ano_fatiamento, coletado_utc FROM anime_pages
  UNION ALL SELECT 'manga', ano_fatiamento, coletado_utc FROM manga_pages
),
cells AS (
  SELECT coalesce(coletado_utc >= '2025-06-01', false) AS later,
         unnest(['kind', 'format', 'status', 'source', 'country', 'score_band', 'genre_count']) AS column_name,
         unnest([kind, r.format, r.status, r.source, r.country_of_origin,
                 floor(r.average_score / 10)::VARCHAR, len(r.genres)::VARCHAR]) AS value
  FROM (${page_records})
  SEMI JOIN (FROM pages WHERE coletado_utc >= '2025-06-01') USING (kind, ano_fatiamento)
),
counts AS (
  SELECT column_name, count(*) FILTER (NOT later) AS old_n, count(*) FILTER (later) AS new_n,
         sum(old_n) OVER (PARTITION BY column_name) AS old_total,
         sum(new_n) OVER (PARTITION BY column_name) AS new_total
  FROM cells GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(old_n), 0)::BIGINT AS baseline_rows, coalesce(sum(new_n), 0)::BIGINT AS current_rows,
       count(*) FILTER (old_n = 0) AS new_values, count(*) FILTER (new_n = 0) AS lost_values,
       sum(abs(new_n / nullif(new_total, 0) - old_n / nullif(old_total, 0))) / 2 AS shift
FROM (SELECT unnest(['kind', 'format', 'status', 'source', 'country', 'score_band', 'genre_count']) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
