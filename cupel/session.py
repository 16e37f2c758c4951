"""SparkSession factory with default settings for these jobs.

This is only a convenience: the library works with any session and never changes its configuration.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # User-defined SQL runs on raw strings, and one malformed value must not fail the load.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets AQE split skewed partitions in the joins of user-defined SQL marts too.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``conf`` overriding the defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return builder.getOrCreate()
