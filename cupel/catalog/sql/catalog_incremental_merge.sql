-- A full load, labelled by the collections in which each work occurs.
SELECT kind, id, w.start_year, w.average_score, w.popularity, w.genres, w.coletado_utc,
       CASE WHEN o.position IS NULL THEN 'inserted' WHEN n.position IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM (${works}) w
LEFT JOIN (${works_where(coletado_utc IS NULL OR coletado_utc < '2025-06-01')}) o USING (kind, id)
LEFT JOIN (${works_where(coletado_utc >= '2025-06-01')}) n USING (kind, id)
