-- Each work once per distinct genre.
SELECT *, unnest(list_distinct(genres)) AS genre FROM (${works})
