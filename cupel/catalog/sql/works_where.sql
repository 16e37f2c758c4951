-- The newest acceptable copy of each work, among the records that meet a condition.
SELECT kind, r.id, r.id_mal, r.format, r.status, r.source, r.country_of_origin AS country, r.season, r.season_year,
       r.title.romaji AS title_romaji, r.title.english AS title_english, r.title.native AS title_native,
       r.start_date.year AS start_year, r.start_date.month AS start_month, r.end_date.year AS end_year,
       r.episodes, r.duration::BIGINT AS duration, r.chapters, r.volumes, r.average_score, r.popularity,
       r.favourites, r.genres, coletado_utc, file_path, position, ano_fatiamento,
       (floor(r.start_date.year / 10) * 10)::INTEGER AS decade
FROM (${page_records})
WHERE r.id IS NOT NULL AND r.start_date.year IS NOT NULL AND ($argument)
  AND coalesce(len([g FOR g IN r.genres IF g IS NULL OR g = 'Hentai']), 0) = 0
QUALIFY row_number() OVER (
  PARTITION BY kind, r.id ORDER BY coletado_utc DESC NULLS LAST, file_path DESC, position DESC
) = 1
