-- Works with several copies, and how the copies differ.
SELECT kind, r.id, count(*) AS copies, count(DISTINCT file_path) AS files,
       count(DISTINCT (r.average_score, r.popularity, r.genres)) AS versions,
       max(r.average_score)::BIGINT - min(r.average_score) AS score_spread,
       min(coletado_utc) AS first_collected, max(coletado_utc) AS last_collected
FROM (${page_records})
WHERE r.id IS NOT NULL
GROUP BY kind, r.id
HAVING count(*) >= 2
