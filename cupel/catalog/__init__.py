"""Anime and manga catalogue, ingested from a paginated API as nested records."""
