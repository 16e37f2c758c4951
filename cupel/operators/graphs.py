"""Graph algorithms implemented as iterative joins and aggregations.

A node's neighbours are never collected in one place, so high-degree nodes are safe. Intermediate
state is saved to the shared checkpoint directory, so losing an executor recomputes at most one step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import skew_join
from cupel.operators.summaries import union_all
from cupel.sources.scratch import materialize, save

_CHECKPOINT_INTERVAL = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src``, ``dst`` edges in both directions, excluding self-loops."""
    forward = F.struct("src", "dst")
    backward = F.expr("struct(dst AS src, src AS dst)")
    return (
        edges.filter("src != dst")
        .select(F.inline(F.array(forward, backward)))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its connected ``component``.

    Edges are undirected and node IDs are bigints. Nodes with no edge to another node are omitted.
    Each iteration contracts every node into the member of its neighbourhood with the smallest hash.
    This shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations
    (Boegeholz, Brand and Todor, 2020). The hash changes every second iteration, because two
    iterations with the same ordering collapse a star of any size.
    """
    graph = save(symmetrize_edges(edges))
    mappings = []
    for iteration in count():
        candidates = graph.rows.select(
            F.col("src").alias("node"),
            F.explode(F.array("src", "dst")).alias("candidate"),
        )
        mapping = candidates.groupBy("node").agg(
            F.min_by("candidate", F.xxhash64(F.lit(iteration // 2), "candidate")).alias(
                "component"
            )
        )
        mappings.append(mapping)
        contracted = graph.rows
        for endpoint in ("src", "dst"):
            contracted = skew_join(
                contracted, mapping.withColumnRenamed("node", endpoint), endpoint
            )
            contracted = contracted.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        graph = save(contracted.filter("src != dst").distinct())
        if graph.count == 0:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = skew_join(mapping, final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute each ``node``'s ``degree`` and ``rank`` in an undirected graph. Ranks start at 1."""
    links = materialize(symmetrize_edges(edges))
    degree = F.count("*").alias("degree")
    nodes = links.groupBy(F.col("src").alias("node")).agg(
        degree, F.lit(1.0).alias("rank")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            nodes = materialize(nodes)
        contributions = nodes.selectExpr("node AS src", "rank / degree AS share")
        rank = (1 - damping) + damping * F.sum("share")
        nodes = (
            skew_join(links, contributions, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(degree, rank.alias("rank"))
        )
    return nodes


def bipartite_distances(memberships: DataFrame, source: str) -> DataFrame:
    """Return the shortest ``distance`` from ``source`` to each reachable ``member``.

    Members that share a ``group`` are one hop apart. The breadth-first search alternates between
    members and groups to avoid generating all pairs within a group. ``memberships`` is read twice
    per iteration and should be materialized.
    """

    def get_neighbours(
        frontier: DataFrame, join_key: str, target_col: str
    ) -> DataFrame:
        return (
            skew_join(memberships, frontier.select(join_key), join_key, "left_semi")
            .select(target_col)
            .distinct()
        )

    source_df = (
        memberships.filter(F.col("member") == source).select("member").distinct()
    )
    levels = [source_df.withColumn("distance", F.lit(0))]
    for distance in count(1):
        neighbours = get_neighbours(
            get_neighbours(levels[-1], "member", "group"), "group", "member"
        )
        # Any neighbour that was already visited must be in one of the last two levels.
        unvisited = neighbours.join(union_all(levels[-2:]), "member", "left_anti")
        level = save(unvisited.withColumn("distance", F.lit(distance)))
        if level.count == 0:
            return union_all(levels)
        levels.append(level.rows)
