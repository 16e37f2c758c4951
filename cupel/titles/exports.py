"""Reader for ad-hoc title exports, which arrive in three dialects of delimited text."""

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.text import MISSING_MARKER
from cupel.sources.files import read_delimited, relative_path

COLUMNS = ("tconst", "primary_title", "start_year", "average_rating")

# Dialect name -> (glob pattern, file format, reader options overriding the format's defaults).
DIALECTS = {
    "tabs": ("titles/*.tsv.gz", "tsv_gz", {}),
    "commas": ("titles/*.csv", "csv", {}),
    "semicolons": (
        "titles/*.txt",
        "csv",
        {
            "delimiter": ";",
            "nullValue": MISSING_MARKER,
            "escape": '"',
            "multiLine": "true",
        },
    ),
}


def read_exports(spark: SparkSession, base_path: str, dialect: str) -> DataFrame:
    """Read all exports of a dialect as string columns, adding each row's source ``file_path``.

    Short rows are padded with nulls and extra fields are dropped.
    """
    pattern, format, options = DIALECTS[dialect]
    df = read_delimited(spark, base_path, pattern, format, COLUMNS, options)
    return df.select(relative_path(spark, base_path).alias("file_path"), "*")
