"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

With a sampling rate of 1.4, each document in a source gets one copy and a 0.4 probability of
another. Independent Bernoulli draws would miss the target by many documents. Pivotal sampling
instead shifts probability mass between two undecided documents until one is decided, which exactly
preserves each document's expectation and the source's total. Sampling runs as a tree reduction:
the one document left undecided in each node is passed up to the next level.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.rows import (
    join_to_documents,
    map_rows,
    null_to_empty,
    pack_columns,
    get_column_type,
    unpack_columns,
)
from cupel.operators.joins import skew_join
from cupel.operators.sequences import add_running_totals_and_lags
from cupel.operators.summaries import union_all
from cupel.sources.scratch import materialize


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(null_to_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: list[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``pattern`` round-robin to sources in code point order, nulls last."""
    numbered_sources = add_running_totals_and_lags(
        docs.select(F.col(source_column).alias("source")).distinct(),
        [],
        [F.asc_nulls_last("source")],
        totals={"number": F.lit(1)},
    )
    weight = F.get(F.lit(pattern), ((F.col("number") - 1) % len(pattern)).cast("int"))
    return numbered_sources.select(
        F.col("source").alias(source_column), weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 256,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document needed to match the source weights.

    ``weights`` contains the source column and ``weight``. A budget of ``total_share`` times the
    total size is allocated to sources by weight. Each target is capped at ``max_repeats`` times
    the source's size, and the excess is redistributed. Each source ends up within half a document
    of its target.

    Returns every row with ``size``, ``source_size``, ``target`` and ``copies``, overwriting any
    columns with those names. The result depends on the seed but not on input partitioning or order.

    Null is treated as a regular source. A source without a positive weight gets no copies, and one
    listed more than once uses its maximum weight. A null or negative size counts as 0, and such a
    document gets only the integer part of its source's sampling rate. Rows with the same id
    (null-safe), source and size are sampled as one document. Empty input gives an empty result.
    """
    if total_share < 0 or max_repeats < 0 or fan_in < 2:
        raise ValueError(
            "the share and the repeats cannot be negative, nor the fan-in below 2"
        )
    unit_key = F.struct(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    packed = pack_columns(docs, unit=unit_key)
    units = materialize(
        packed.groupBy("unit").agg((F.count("*") * F.col("unit.size")).alias("volume"))
    ).withColumn("origin", _null_safe_source_key("unit.source"))

    source_weights = weights.groupBy(
        _null_safe_source_key(source_column).alias("origin")
    ).agg(F.max("weight").cast("double").alias("weight"))
    sources = materialize(
        units.groupBy("origin")
        .agg(
            F.sum("volume").alias("source_size"),
            F.ceil(F.count("*") / fan_in).alias("leaves"),
        )
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    targets = _with_targets(sources, total_share, max_repeats).withColumn(
        "rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    )

    units_with_rates = skew_join(units, targets, "origin")
    max_leaves = sources.agg(F.max("leaves")).first()[0] or 1
    extra_copies = _select_extra_copies(
        units_with_rates, max_leaves, fan_in, seed
    ).withColumn("extra", F.lit(1))
    copy_counts = units_with_rates.join(extra_copies, "unit", "left").select(
        "unit",
        "source_size",
        "target",
        (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"),
    )
    return unpack_columns(
        join_to_documents(packed, copy_counts, "unit"),
        size=F.col("unit.size"),
        **{name: F.col(name) for name in ("source_size", "target", "copies")},
    )


def resample_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    **options,
) -> DataFrame:
    """Repeat each row by its ``mix_sources`` copy count, returning only the input columns."""
    packed = pack_columns(
        docs, doc_id=F.col(id_column), source=F.col(source_column), size=size
    )
    weights = weights.select(F.col(source_column).alias("source"), "weight")
    mixed = mix_sources(packed, weights, F.col("size"), **options)
    return unpack_columns(
        mixed.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _null_safe_source_key(source_column: str) -> Column:
    """Wrap the source column in a struct for use as a null-safe join key."""
    return F.struct(F.col(source_column).alias("source"))


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit weight until no new source is capped."""
    max_size = F.col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") * size_per_weight >= max_size) & (
            F.col("weight") > 0
        )
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_size)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_size_per_weight = (
            (total_size * total_share - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, max_size)
            )
        size_per_weight = next_size_per_weight


class SamplingUnit(NamedTuple):
    """An undecided document whose probability of an extra copy is ``mass / volume``.

    ``volume`` is the size that one extra copy adds.
    """

    source: Any
    node: int
    id: Any
    size: int
    volume: int
    mass: float
    draw: float


def run_pivotal_sampling(
    units: Iterable[SamplingUnit],
) -> tuple[list[SamplingUnit], SamplingUnit]:
    """Sample units pairwise, returning those selected for an extra copy and the undecided one."""
    selected = []
    pivot, *candidates = units
    for candidate in candidates:
        total_mass = pivot.mass + candidate.mass
        min_mass = max(0.0, total_mass - candidate.volume)
        max_mass = min(total_mass, pivot.volume)
        pivot_gains_mass = (
            candidate.draw * (max_mass - min_mass) < pivot.mass - min_mass
        )
        recipient, donor = (
            (pivot, candidate) if pivot_gains_mass else (candidate, pivot)
        )
        if total_mass >= recipient.volume:
            selected.append(recipient)
            pivot = donor._replace(mass=total_mass - recipient.volume)
        else:
            pivot = recipient._replace(mass=total_mass)
    return selected, pivot


def _sample_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, node_rows in groupby(rows, itemgetter(0, 1)):
        selected, undecided = run_pivotal_sampling(map(SamplingUnit._make, node_rows))
        yield from ((*unit[:-1], True) for unit in selected)
        yield (*undecided[:-1], False)


def _select_extra_copies(
    units_with_rates: DataFrame, num_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Select the units that get one copy beyond the integer part of their source's sampling rate."""
    undecided = units_with_rates.select(
        "unit.source",
        F.pmod(F.xxhash64(F.lit(seed), "unit"), "leaves").alias("node"),
        "unit.id",
        "unit.size",
        "volume",
        (F.col("rate") % 1 * F.col("volume")).alias("mass"),
    ).filter("mass > 0")
    schema = ", ".join(
        f"{name} {get_column_type(undecided, name)}" for name in undecided.columns
    )

    selected_dfs = []
    while True:
        random_bits = F.xxhash64(
            F.lit(seed), F.lit(len(selected_dfs)), "id", "source", "size"
        )
        # Sort large documents first so that the one left undecided tends to be small.
        sorted_units = (
            undecided.withColumn(
                "draw", F.shiftrightunsigned(random_bits, 11) / 2.0**53
            )
            .repartition("source", "node")
            .sortWithinPartitions("source", "node", F.desc("volume"), "id", "size")
        )
        sampled = materialize(
            map_rows(sorted_units, _sample_nodes, f"{schema}, won boolean")
        )
        selected_dfs.append(sampled.filter("won").drop("won"))
        undecided = sampled.filter("NOT won").drop("won")
        if num_nodes == 1:
            break
        undecided = undecided.withColumn("node", F.expr(f"node div {fan_in}"))
        num_nodes = -(-num_nodes // fan_in)

    selected_dfs.append(undecided.filter("2 * mass >= volume"))
    return union_all(selected_dfs).select(
        F.struct("id", "source", "size").alias("unit")
    )
