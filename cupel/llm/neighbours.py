"""Approximate nearest neighbour search by inner product over sharded HNSW graphs.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors
cannot cause task skew. The index is a table with one row of flat arrays per shard and can be stored
as Parquet. Each block of queries is searched against every shard, and the results are merged.
"""

import math
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.hnsw import Graph
from cupel.llm.rows import map_rows
from cupel.operators.ranking import top_per_group
from cupel.sources.scratch import materialize, save

_INDEX_SCHEMA = """
    dimensions int, shard int, vectors array<double>, neighbours array<int>,
    layer_sizes array<int>, ids array<long>, id_offsets array<int>"""
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 10_000,
    min_shards: int = 4,
    degree: int = 16,
    build_width: int = 96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Index all valid vectors in at least ``min_shards`` shards of up to about ``shard_rows`` rows.

    Larger shards make searches cheaper but need more memory per task. Each node has ``degree``
    links on the upper layers and twice as many on the base layer, chosen from ``build_width``
    candidates. Duplicate vectors within a shard share one node, which stores all their ids.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Vectors of different dimensions are indexed separately. Other columns
    are not read.
    """
    if degree < 2:
        raise ValueError("a node needs at least two links")
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    num_shards = max(min_shards, math.ceil(vectors.count() / shard_rows))

    def build_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (dimensions, shard), members in groupby(rows, itemgetter(0, 1)):
            ids_by_vector: dict[bytes, set[int]] = {}
            for _, _, vec_id, vector in members:
                ids_by_vector.setdefault(vector.tobytes(), set()).add(vec_id)
            points = np.frombuffer(b"".join(ids_by_vector)).copy()
            graph = Graph.build(points.reshape(-1, dimensions), degree, build_width)
            ids = [
                vec_id
                for vec_ids in ids_by_vector.values()
                for vec_id in sorted(vec_ids)
            ]
            offsets = np.cumsum([0, *map(len, ids_by_vector.values())], dtype=np.int32)
            yield dimensions, shard, points, *graph.flat(), ids, offsets

    shard = F.pmod(F.xxhash64("id"), num_shards).cast("int").alias("shard")
    partitioned = (
        valid_vectors.select("dimensions", shard, "id", "vector")
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(
            "dimensions", "shard", F.xxhash64("vector", "shard"), "id"
        )
    )
    return materialize(map_rows(partitioned, build_shards, _INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    search_width: int | None = 128,
    block_rows: int = 10_000,
    exclude_own_id: bool = False,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact double-precision inner products, with ties broken by the smaller id. Each shard
    is searched with beam width ``search_width``; a wider beam improves recall but costs more.
    ``None`` bypasses the graphs and runs the brute-force search that :func:`measure_recall` needs.

    Queries that are invalid for indexing produce no rows, and a query is compared only with vectors
    of the same dimension. A duplicate id, in the queries or the index, is ranked once by its best
    score.
    """
    saved_queries = save(
        _filter_valid_vectors(queries, id_column, vector_column).distinct()
    )
    num_blocks = max(1, math.ceil(saved_queries.count / block_rows))
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_group(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard_table.num_rows or not query_block.num_rows:
            return _HITS_SCHEMA.empty_table()
        return _search_shard(shard_table, query_block, k, search_width, exclude_own_id)

    def group_by_task(rows: DataFrame):
        task_id = (F.col("block") * num_shards + F.col("shard")).cast("int")
        partitioned = rows.withColumn("task", task_id).repartitionById(
            num_blocks * num_shards, "task"
        )
        return partitioned.groupBy("task", "dimensions")

    replicated_index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    replicated_queries = saved_queries.rows.withColumn(
        "block", F.pmod(F.xxhash64("id"), num_blocks)
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    hits = (
        group_by_task(replicated_index)
        .cogroup(group_by_task(replicated_queries))
        .applyInArrow(search_group, "query_id long, vec_id long, score double")
    )
    ranked = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(index: DataFrame, queries: DataFrame, k: int, **options) -> float:
    """Measure recall@k of ``search_index`` with the given options against a brute-force search.

    A vector tied with the last true neighbour counts as a hit. Recall is 1 if there are no true
    neighbours.
    """
    ground_truth = search_index(index, queries, k, **(options | {"search_width": None}))
    expected = ground_truth.groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("due")
    )
    per_query = (
        expected.join(search_index(index, queries, k, **options), "query_id", "left")
        .groupBy("query_id", "due")
        .agg(F.count_if(F.col("score") >= F.col("least")).alias("found"))
    )
    num_found, num_expected = per_query.agg(F.sum("found"), F.sum("due")).first()
    return num_found / num_expected if num_expected else 1.0


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return vectors.filter(is_valid).withColumn("dimensions", F.size("vector"))


def _search_shard(
    shard_table: pa.Table,
    query_block: pa.Table,
    k: int,
    search_width: int | None,
    exclude_own_id: bool,
) -> pa.Table:
    points, neighbours, layer_sizes, ids, offsets = (
        shard_table[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "layer_sizes", "ids", "id_offsets")
    )
    queries = (
        query_block["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(query_block.num_rows, -1)
    )
    points = points.reshape(-1, queries.shape[1])
    if search_width is None:
        candidates = repeat(np.arange(len(points)))
    else:
        candidates = Graph.from_flat(points, neighbours, layer_sizes).search(
            queries, max(search_width, k + 1)
        )

    # Only the k + 1 smallest ids of a node can appear in a query's top k.
    ids_by_node = [
        vec_ids[: k + 1].tolist() for vec_ids in np.split(ids, offsets[1:-1])
    ]
    best_scores: dict[tuple[int, int], float] = {}
    for query_id, query, nodes in zip(
        query_block["id"].to_pylist(), queries, candidates
    ):
        nodes = nodes[nodes >= 0]
        scores = (points[nodes] * query).sum(axis=1)
        order = np.argsort(-scores)
        selected_ids = set()
        previous_score = None
        for score, node in zip(scores[order], nodes[order]):
            if len(selected_ids) >= k and score != previous_score:
                break
            for vec_id in ids_by_node[node]:
                if vec_id != query_id or not exclude_own_id:
                    selected_ids.add(vec_id)
                    best_scores[query_id, vec_id] = max(
                        score, best_scores.get((query_id, vec_id), score)
                    )
            previous_score = score
    pairs = np.array(list(best_scores), np.int64).reshape(-1, 2)
    return pa.table(
        [pairs[:, 0], pairs[:, 1], list(best_scores.values())], schema=_HITS_SCHEMA
    )
