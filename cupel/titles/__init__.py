"""Jobs and queries for film and TV titles: series, episodes, ratings, cast and crew."""
