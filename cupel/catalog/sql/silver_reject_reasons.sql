-- The records that do not become works, with the first reason that applies.
SELECT kind, file_path, position::INTEGER AS position, r.id,
       CASE WHEN r.id IS NULL THEN 'no_id'
            WHEN r.start_date.year IS NULL THEN 'no_start_year'
            WHEN list_contains(r.genres, 'Hentai') THEN 'blocked_genre'
            WHEN list_count(r.genres) < len(r.genres) THEN 'null_genre'
            ELSE 'duplicate' END AS reason
FROM (${page_records}) ANTI JOIN (${works}) USING (kind, file_path, position)
