"""The jobs and reports that come with the library, by name."""

import inspect

from cupel.catalog import queries as catalog
from cupel.catalog.job import catalog_job
from cupel.quality import queries as quality
from cupel.ratings import queries as ratings
from cupel.titles import queries as titles
from cupel.titles.job import credits_job, filmography_job, releases_job, title_job

JOBS = {
    "titles": title_job,
    "catalog": catalog_job,
    "credits": credits_job,
    "filmography": filmography_job,
    "releases": releases_job,
}

REPORTS = {
    name: report
    for module in (titles, catalog, ratings, quality)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}
"""Functions of a session and a folder of raw Parquet tables."""
