"""K-means clustering of tag sets, implemented with joins and aggregations.

Centroids are kept in a table with one row per tag. Only two numbers per cluster are collected to
the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cupel.operators.joins import skew_join
from cupel.sources.scratch import materialize, save


@dataclass(frozen=True)
class _Centroids:
    counts: DataFrame
    """For each ``_tag``, the number of rows in each cluster that have it."""
    sizes: tuple[int, ...]
    squares: tuple[int, ...]
    """The sum of squared tag counts for each cluster."""


def cluster_tag_sets(
    df: DataFrame, tags_col: str, num_clusters: int, seed: int = 0
) -> DataFrame:
    """Add each row's cluster as ``segment``, and its squared ``distance`` to the centroid.

    ``tags_col`` must contain non-empty sorted sets without nulls, which are treated as binary
    vectors. The distinct sets are clustered, weighted by row count. Centroids are initialized from
    the sets with the smallest seeded hashes, so the result does not depend on data size or
    partitioning. Iteration continues until the assignments converge. An empty cluster is
    reinitialized with the set farthest from its assigned centroid.
    """
    tag_sets = save(df.groupBy(tags_col).agg(F.count("*").alias("_weight")))
    num_clusters = min(num_clusters, tag_sets.count)
    if num_clusters == 0:
        return df.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})

    hash_order = [F.xxhash64(F.lit(seed), tags_col), tags_col]
    initial_sets = tag_sets.rows.orderBy(*hash_order).limit(num_clusters)
    assignments = initial_sets.withColumn(
        "segment", F.row_number().over(Window.orderBy(*hash_order)) - 1
    )
    seen_states = set()
    while True:
        centroids = _compute_centroids(assignments, tags_col, num_clusters)
        assignments = _assign_nearest_centroid(tag_sets.rows, tags_col, centroids)
        # These exact sums determine the total distance, which decreases whenever a centroid moves.
        if (centroids.sizes, centroids.squares) in seen_states:
            return skew_join(df, assignments.drop("_weight"), tags_col)
        seen_states.add((centroids.sizes, centroids.squares))
        if 0 in centroids.sizes:
            farthest_set = assignments.orderBy(F.desc("distance"), *hash_order).first()[
                tags_col
            ]
            reseeded_cluster = F.when(
                F.col(tags_col) == F.lit(farthest_set), centroids.sizes.index(0)
            )
            assignments = assignments.withColumn(
                "segment", F.coalesce(reseeded_cluster, "segment")
            )


def _compute_centroids(
    assignments: DataFrame, tags_col: str, num_clusters: int
) -> _Centroids:
    """Compute centroid statistics. A null tag is appended to every set to count cluster sizes."""
    weights = (F.expr(f"if(segment = {n}, _weight, 0)") for n in range(num_clusters))
    counts = (
        assignments.withColumn("_tag", F.explode(F.array_append(tags_col, F.lit(None))))
        .groupBy("_tag")
        .agg(F.array(*map(F.sum, weights)).alias("_counts"))
    )
    decimal_counts = [
        F.col("_counts")[n].cast("decimal(18, 0)") for n in range(num_clusters)
    ]
    metric_exprs = [F.max(count) for count in decimal_counts]
    metric_exprs += [
        F.sum(F.when(F.isnotnull("_tag"), count * count)) for count in decimal_counts
    ]
    observation = Observation()
    counts = materialize(
        counts.observe(observation, F.concat_ws(" ", *metric_exprs).alias("sums"))
    )
    metrics = tuple(map(int, observation.get["sums"].split()))
    return _Centroids(counts, metrics[:num_clusters], metrics[num_clusters:])


def _assign_nearest_centroid(
    tag_sets: DataFrame, tags_col: str, centroids: _Centroids
) -> DataFrame:
    """Assign each tag set to the nearest centroid by squared Euclidean distance.

    For a set x and a centroid m: |x - m|^2 = size(x) + |m|^2 - 2 * dot(x, m).
    """
    candidates = [
        F.struct(
            (
                F.size(tags_col)
                + sum_squares / size**2
                - 2 * F.sum(F.col("_counts")[n]) / size
            ).alias("gap"),
            F.lit(n).alias("segment"),
        )
        for n, (size, sum_squares) in enumerate(zip(centroids.sizes, centroids.squares))
        if size
    ]
    exploded_df = tag_sets.withColumn("_tag", F.explode(tags_col))
    return (
        skew_join(exploded_df, centroids.counts, "_tag", "left")
        .withColumn("_counts", F.coalesce("_counts", F.lit([0] * len(centroids.sizes))))
        .groupBy(tags_col, "_weight")
        .agg(F.array_min(F.array(*candidates)).alias("_best"))
        .selectExpr(
            tags_col, "_weight", "_best.segment", "greatest(_best.gap, 0) AS distance"
        )
    )
