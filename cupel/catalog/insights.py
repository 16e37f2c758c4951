"""Catalogue drill-downs and title-based record linkage between works."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.catalog.works import MIN_TRUSTED_POPULARITY, WORK_KEY, decade
from cupel.functions.text import match_key
from cupel.operators.graphs import connected_components
from cupel.operators.joins import skew_join
from cupel.sources.scratch import materialize

TITLE_COLUMNS = ("title_romaji", "title_english", "title_native")
PLACEHOLDER_TITLE = "untitled"


def rollup(works: DataFrame) -> DataFrame:
    """Roll up totals by kind, decade and format; ``depth`` is the number of grouped columns."""
    rollup_cols = ["kind", "decade", "format"]
    # Pre-aggregate at the finest grain so the rollup does not expand every work once per level.
    base_agg_df = works.groupBy("kind", decade(), "format").agg(
        F.count("*").alias("items"),
        F.count_if(F.col("popularity") >= MIN_TRUSTED_POPULARITY).alias(
            "popular_items"
        ),
        F.count("average_score").alias("scored"),
        F.sum("average_score").alias("points"),
    )
    totals_df = base_agg_df.rollup(*rollup_cols).agg(
        (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("items").alias("items"),
        F.sum("popular_items").alias("popular_items"),
        F.round(F.try_divide(F.sum("points"), F.sum("scored")), 2).alias("avg_score"),
    )
    return totals_df.filter("items > 0").select(
        "depth", *rollup_cols, "items", "popular_items", "avg_score"
    )


def compute_popularity_correlation(works: DataFrame) -> DataFrame:
    """Compute the correlation and slope of score against log popularity per kind and decade."""
    score = F.col("average_score")
    log_popularity = F.log("popularity")
    has_variance = (F.min(score) < F.max(score)) & (
        F.min("popularity") < F.max("popularity")
    )
    covariance = F.covar_pop(score, log_popularity)
    variance = F.var_pop(log_popularity)
    correlation = F.try_divide(covariance, F.sqrt(variance * F.var_pop(score)))
    return (
        works.filter(score.isNotNull() & (F.col("popularity") >= 1))
        .groupBy("kind", decade())
        .agg(
            F.count("*").alias("items"),
            F.when(has_variance, F.round(correlation, 6)).alias("correlation"),
            F.when(has_variance, F.round(F.try_divide(covariance, variance), 6)).alias(
                "slope"
            ),
        )
    )


def match_adaptations(works: DataFrame) -> DataFrame:
    """Match each anime adaptation to the most popular same-title manga that started no later.

    Candidates are aggregated by title and year, then accumulated with a running window. This avoids
    a many-to-many join, so a title shared by thousands of works needs only one row per year.
    """
    is_manga = F.col("kind") == "manga"
    title_key = match_key(F.col("title_romaji")).alias("title")
    eligible_df = works.filter(is_manga | (F.col("source") == "MANGA"))
    titles_df = materialize(
        eligible_df.select(
            *WORK_KEY, title_key, "start_year", "average_score", "popularity"
        )
    )
    # The max struct is the most popular candidate; the inverted id breaks ties by smallest id.
    candidate = F.struct(
        "popularity",
        F.bitwise_not("id").alias("inverted"),
        "id",
        "start_year",
        "average_score",
    )
    yearly_df = (
        titles_df.filter(F.col("title").isNotNull())
        .groupBy("title", "start_year")
        .agg(
            F.count_if(is_manga).alias("new"),
            F.max(F.when(is_manga, candidate)).alias("best"),
        )
    )
    running_window = Window.partitionBy("title").orderBy("start_year")
    candidates_df = yearly_df.select(
        "title",
        "start_year",
        F.sum("new").over(running_window).alias("candidates"),
        F.max("best").over(running_window).alias("original"),
    )
    return skew_join(
        titles_df.filter(~is_manga), candidates_df, ["title", "start_year"], "left"
    ).selectExpr(
        "id AS anime_id",
        "coalesce(candidates, 0) AS candidates",
        "original.id AS manga_id",
        "average_score AS anime_score",
        "original.average_score AS manga_score",
        "bigint(start_year) - original.start_year AS years_between",
    )


def cluster_franchises(works: DataFrame) -> DataFrame:
    """Group works into connected components by shared titles, each rooted at its smallest key."""
    title_variants = F.array_compact(
        F.array(*(match_key(F.col(col_name)) for col_name in TITLE_COLUMNS))
    )
    nodes_df = materialize(
        works.select(
            *WORK_KEY,
            F.array_except(title_variants, F.lit([PLACEHOLDER_TITLE])).alias("titles"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    # Link each work to one hub node per title to avoid generating all pairwise edges.
    node_titles_df = nodes_df.select(
        F.col("node").alias("src"), F.explode("titles").alias("title")
    )
    hubs_df = node_titles_df.groupBy("title").agg(
        F.min("src").alias("dst"), F.count("*").alias("bearers")
    )
    edges_df = skew_join(node_titles_df, hubs_df.filter("bearers > 1"), "title").select(
        "src", "dst"
    )

    components_df = materialize(
        nodes_df.join(connected_components(edges_df), "node", "left").select(
            *WORK_KEY, F.coalesce("component", "node").alias("franchise")
        )
    )
    roots_df = components_df.groupBy("franchise").agg(
        F.min(F.struct(*WORK_KEY)).alias("root"), F.count("*").alias("members")
    )
    return skew_join(components_df, roots_df, "franchise").selectExpr(
        *WORK_KEY, "root.kind AS root_kind", "root.id AS root_id", "members"
    )
