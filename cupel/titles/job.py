"""Title job definitions.

The main job builds episode ratings and a season summary from four gzipped dumps.
"""

from importlib.resources import files

from cupel.functions.text import sql_string
from cupel.operators.refine import Refinement
from cupel.plans.declaration import Job, KeyFilter, Mart, Source
from cupel.plans.job_files import load_job
from cupel.quality.checks import in_range, not_empty, not_null, unique
from cupel.sources.extract import SOURCE_FILE
from cupel.titles import marts

FEATURED_SERIES = "tx0000001"

# Valid value ranges (inclusive).
SEASON_RANGE = (1, 50)
EPISODE_NUMBER_RANGE = (1, 100)
RATING_RANGE = (0, 10)

EPISODE_STEPS = Refinement(
    rename={
        "tconst": "episode_id",
        "parent_tconst": "series_id",
        "season_number": "season",
        "episode_number": "episode",
    },
    casts={"season": "int", "episode": "int"},
    drop=[SOURCE_FILE],
)
RATING_STEPS = Refinement(
    casts={"average_rating": "double", "num_votes": "int"}, drop=[SOURCE_FILE]
)
BASICS_STEPS = Refinement(rename={"tconst": "title_id"}, drop=[SOURCE_FILE])
CREW_STEPS = Refinement(rename={"tconst": "episode_id"}, drop=[SOURCE_FILE])

EPISODE_CHECKS = (
    *map(not_null, ("episode_id", "season", "episode")),
    unique("episode_id"),
    in_range("season", *SEASON_RANGE),
    in_range("episode", *EPISODE_NUMBER_RANGE),
)
RATING_CHECKS = (
    not_null("tconst"),
    unique("tconst"),
    in_range("average_rating", *RATING_RANGE),
)


def title_job(series_id: str | None = None, strict: bool = True) -> Job:
    """Build the title job for one series, or for all series if ``series_id`` is None.

    The basics and crew sources are filtered to the extracted episodes.
    """
    episode_key_filter = KeyFilter("episode", "tconst")
    return Job(
        name="titles",
        description="Episodes and their ratings, summarised by season",
        strict=strict,
        sources=[
            make_title_source(
                "episode",
                where=(
                    None
                    if series_id is None
                    else f"parent_tconst = {sql_string(series_id)}"
                ),
                bronze_checks=[not_empty()],
                silver=EPISODE_STEPS,
                silver_checks=EPISODE_CHECKS,
            ),
            make_title_source(
                "ratings", silver=RATING_STEPS, silver_checks=RATING_CHECKS
            ),
            make_title_source(
                "basics",
                key_filter=episode_key_filter,
                silver=BASICS_STEPS,
                silver_checks=[not_null("title_id")],
            ),
            make_title_source(
                "crew",
                key_filter=episode_key_filter,
                silver=CREW_STEPS,
                silver_checks=[not_null("episode_id")],
            ),
        ],
        marts=[
            Mart(
                "episode_ratings",
                lambda t: marts.episode_ratings(
                    t["episode"], t["ratings"], t["basics"]
                ),
            ),
            Mart(
                "season_summary",
                lambda t: marts.season_summary(t["episode"], t["ratings"]),
                checks=[not_empty(), not_null("season")],
            ),
        ],
    )


def credits_job() -> Job:
    """Load the ``credits.toml`` job, which counts credits and people by role and generation."""
    return load_job(files(__package__) / "credits.toml")


def filmography_job() -> Job:
    """Load the ``filmography.toml`` job, which counts episodes and series per person and role."""
    return load_job(files(__package__) / "filmography.toml")


def releases_job() -> Job:
    """Build the job that counts distinct titles by type and start year."""
    columns = ["tconst", "title_type", "start_year"]
    steps = Refinement(
        select=columns,
        casts={"start_year": "int"},
        where="tconst IS NOT NULL",
        dedup=columns,
    )
    counts_sql = (
        "SELECT title_type, start_year, count(*) AS titles FROM basics GROUP BY 1, 2"
    )
    return Job(
        name="releases",
        description="Titles by type and start year",
        sources=[make_title_source("basics", silver=steps)],
        marts=[Mart("titles_by_year", counts_sql)],
    )


def make_title_source(name: str, **kwargs) -> Source:
    """Create a ``Source`` for the gzipped TSV dump ``title.<name>.tsv.gz``."""
    return Source(name, f"title.{name}.tsv.gz", "tsv_gz", **kwargs)
