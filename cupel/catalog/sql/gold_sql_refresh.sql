-- Works by kind, country and source.
SELECT kind, country, source, count(*) AS items, ${mean_score(average_score)} AS avg_score,
       sum(favourites)::BIGINT AS total_favourites, count(*) / any_value(all_works) AS share_of_kind
FROM (SELECT *, count(*) OVER (PARTITION BY kind) AS all_works FROM (${works}))
GROUP BY kind, country, source
