"""Link similar members within groups of any size without enumerating all pairs.

Each task processes a tile of bounded size and returns its spanning forest, which has fewer edges
than members. A large group is split into blocks, and its most central member (the hub) is
replicated to each. Members that reach the hub are connected and need no further comparison. Only
the remaining members are compared against every block, so connectivity is preserved and a group of
near-duplicates takes linear work.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.rows import map_rows
from cupel.operators.joins import skew_join
from cupel.operators.ranking import deduplicate
from cupel.sources.scratch import materialize, save

Matcher = Callable[[int, np.ndarray], np.ndarray]
"""Takes a member's index in a tile and candidate indices; returns a boolean mask of the matches."""


def link_groups(
    members: DataFrame,
    payload_columns: Sequence[str],
    matcher_factory: Callable[..., Matcher],
) -> DataFrame:
    """Return ``src``, ``dst`` edges that preserve the connected components of each group.

    ``members`` has ``group``, ``node``, ``centrality``, ``load`` (the fraction of a block that the
    member fills), ``blocks`` (the sum of its group's loads, rounded up) and the
    ``payload_columns``. ``matcher_factory`` is called with the payload columns of each tile.
    """
    members = members.withColumn("block", _assign_block("blocks"))
    large_groups = members.filter("blocks > 1")
    hubs = save(deduplicate(large_groups, ["group"], [F.desc("centrality"), "node"]))
    local_edges = _search_tiles(
        members.withColumn("hub", F.lit(False))
        .unionByName(
            hubs.rows.withColumn("hub", F.lit(True)).withColumn(
                "block", _explode_block_ids("blocks")
            )
        )
        .withColumn("stripe", F.lit(0)),
        payload_columns,
        matcher_factory,
    )
    if not hubs.count:
        return local_edges.select("src", "dst")

    local_edges = materialize(local_edges)
    linked_to_hub = local_edges.filter("to_hub").select(
        "group", F.col("src").alias("node")
    )
    unmatched = materialize(
        large_groups.join(linked_to_hub, ["group", "node"], "left_anti")
    )
    stripe_counts = materialize(
        unmatched.groupBy("group").agg(F.ceil(F.sum("load")).alias("stripes"))
    )
    probes = skew_join(unmatched, stripe_counts, "group").withColumn(
        "stripe", _assign_block("stripes")
    )
    candidates = skew_join(large_groups, stripe_counts, "group").withColumn(
        "stripe", _explode_block_ids("stripes")
    )
    tiles = candidates.unionByName(
        probes.withColumn("block", _explode_block_ids("blocks"))
    )
    cross_block_edges = _search_tiles(
        tiles.withColumn("hub", F.lit(False)), payload_columns, matcher_factory
    )
    return local_edges.union(cross_block_edges).select("src", "dst")


def build_spanning_forest(
    num_nodes: int, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield ``(member, root)`` for each non-root member. A component's root is its lowest index."""
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = matcher(frontier.pop(), unvisited)
            neighbours, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += neighbours
            yield from ((member, root) for member in neighbours)


def _assign_block(count_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), count_column)


def _explode_block_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _search_tiles(
    tiles: DataFrame,
    payload_columns: Sequence[str],
    matcher_factory: Callable[..., Matcher],
) -> DataFrame:
    def generate_edges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _, _), tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            _, _, _, is_hub, nodes, *columns = zip(*tile_rows)
            for member, root in build_spanning_forest(
                len(nodes), matcher_factory(*columns)
            ):
                yield group, nodes[member], nodes[root], is_hub[root]

    tile_keys = ["group", "stripe", "block"]
    sorted_tiles = (
        tiles.select(*tile_keys, "hub", "node", *payload_columns)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, F.desc("hub"), "node")
    )
    return map_rows(
        sorted_tiles, generate_edges, "group long, src long, dst long, to_hub boolean"
    )
