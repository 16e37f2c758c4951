-- Pages, records, dropped records and works of each kind.
WITH kinds(kind, bronze_rows) AS (
  SELECT 'anime', count(*) FROM anime_pages UNION ALL SELECT 'manga', count(*) FROM manga_pages
),
dropped AS (${silver_reject_reasons})
SELECT kind, bronze_rows,
       (SELECT count(*) FROM (${page_records}) WHERE kind = k.kind) AS records,
       (SELECT count(*) FROM dropped WHERE kind = k.kind AND reason != 'duplicate') AS filtered_out,
       (SELECT count(*) FROM dropped WHERE kind = k.kind AND reason = 'duplicate') AS duplicates,
       (SELECT count(*) FROM (${works}) WHERE kind = k.kind) AS silver_rows
FROM kinds k
