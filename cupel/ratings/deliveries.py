"""Full snapshots of the ratings table, published only if they pass its quality gate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.numbers import to_integer, to_real
from cupel.plans.run import GateFailure, Run, Write
from cupel.quality.checks import in_range, not_null, unique
from cupel.sources.lake import Lake
from cupel.sources.literals import literal_rows
from cupel.titles.job import RATING_RANGE

JOB, TABLE = "ratings", "delivered"
CHECKS = (not_null("tconst"), unique("tconst"), in_range("rating", *RATING_RANGE))


def publish_if_valid(lake: Lake, df: DataFrame, delivery_number: int) -> list[dict]:
    """Overwrite the Silver table with a snapshot if it is valid, and return any failed checks.

    A rejected snapshot is never visible to readers. Check results are recorded either way.
    """
    snapshot = df.select(
        "tconst",
        to_real(F.col("average_rating")).alias("rating"),
        to_integer(F.col("num_votes")).alias("votes"),
        F.lit(delivery_number).alias("delivery"),
    )
    try:
        with Run(lake, JOB) as run:
            run.publish("silver", [Write(TABLE, lambda _: snapshot, CHECKS)])
    except GateFailure as failure:
        return list(failure.failed)
    return []


def read_published_ratings(lake: Lake) -> DataFrame:
    """Return the latest published snapshot, or an empty DataFrame if there is none."""
    table = lake.table("silver", JOB, TABLE)
    if table.exists():
        return table.read()
    return literal_rows(
        lake.spark, [], "tconst string, rating double, votes int, delivery int"
    )
