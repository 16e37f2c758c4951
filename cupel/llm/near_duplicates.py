"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

1. Compute band keys and an odd sketch for each text, and deduplicate identical shingle sets.
2. Compare the sketches of documents that share a band to form candidate clusters.
3. Fetch the texts of those documents only. Within each cluster, verify the pairs that pass the
   sketch filter against their full shingle sets.
4. Compute connected components over the verified links and the identical sets.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cupel.llm.group_links import Matcher, link_groups
from cupel.llm.odd_sketch import SimilarityScheme
from cupel.llm.rows import (
    join_to_documents,
    map_rows,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from cupel.operators.graphs import connected_components
from cupel.operators.joins import skew_join
from cupel.operators.ranking import deduplicate
from cupel.sources.scratch import materialize

_SHINGLES_PER_BLOCK = 1_000_000


def find_near_duplicates(
    docs: DataFrame,
    scheme: SimilarityScheme = SimilarityScheme(),
    *,
    block_docs: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Transitively cluster documents whose shingle sets meet the scheme's similarity threshold.

    Returns one row per input row: the integer id, ``n_shingles``, ``component_id`` (the smallest id
    in its cluster) and ``kept``. There are no false positives, the false negative rate per link is
    at most about 1 in 100,000, and bucket and cluster sizes are not capped. A task compares two
    blocks of about ``block_docs`` documents at a time; the block size does not affect the result.

    Null texts and texts without words are never matched. Neither are rows with a null id, which get
    a null component and are kept. Rows that share an id are treated as one document with the links
    of all its texts. Other columns are not read.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        null_to_empty(text_column).cast("binary").alias("text"),
    )
    signatures = materialize(
        map_rows(
            texts,
            partial(_compute_signatures, scheme),
            "node long, n_shingles long, digest binary, sketch binary, bands array<long>",
        )
    )
    valid_signatures = signatures.filter("node IS NOT NULL AND n_shingles > 0")
    unique_signatures = materialize(deduplicate(valid_signatures, ["digest"], ["node"]))
    exact_links = skew_join(
        valid_signatures.selectExpr("digest", "node AS src"),
        unique_signatures.selectExpr("digest", "node AS dst"),
        "digest",
    ).drop("digest")

    candidates = materialize(_with_shared_buckets(unique_signatures))
    candidate_clusters = connected_components(
        _find_candidate_links(candidates, scheme, block_docs)
    )
    cluster_members = candidates.drop("buckets").join(candidate_clusters, "node")
    verified_links = _verify_links(cluster_members, texts, scheme, block_docs)

    components = materialize(
        connected_components(verified_links.unionByName(exact_links))
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = skew_join(
        signatures, skew_join(components, min_ids, "component"), "node", "left"
    )
    component_id = F.coalesce("smallest", "node")
    return labelled.select(
        F.col("node").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: SimilarityScheme = SimilarityScheme(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` cluster, returning its rows unchanged."""
    packed = pack_columns(
        docs, doc_id=F.col(id_column).cast("long"), text=F.col(text_column)
    )
    duplicate_ids = (
        find_near_duplicates(packed, scheme).filter("NOT kept").select("doc_id")
    )
    return unpack_columns(
        join_to_documents(packed, duplicate_ids, "doc_id", "left_anti")
    )


def _compute_signatures(
    scheme: SimilarityScheme, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for node, text in rows:
        shingles = scheme.shingles(text)
        if len(shingles):
            samples = scheme.min_hashes(shingles)
            digest = xxh3_128_digest(shingles)
            yield node, len(shingles), digest, scheme.sketch(samples), scheme.band_keys(
                samples
            )
        else:
            yield node, 0, None, None, None


def _with_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the signatures that share an LSH bucket, with those ``buckets`` and their sizes.

    ``centrality`` is the sum of those sizes; a higher value means the document is closer to the
    centre of its cluster.
    """
    bucket_entries = signatures.select("node", F.explode("bands").alias("group"))
    shared_buckets = (
        bucket_entries.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    buckets_by_node = (
        skew_join(bucket_entries, shared_buckets, "group")
        .groupBy("node")
        .agg(
            F.collect_set(F.struct("group", "size")).alias("buckets"),
            F.sum("size").alias("centrality"),
        )
    )
    return signatures.select("node", "n_shingles", "sketch").join(
        buckets_by_node, "node"
    )


def _find_candidate_links(
    candidates: DataFrame, scheme: SimilarityScheme, block_docs: int
) -> DataFrame:
    members = candidates.select(
        "node", "centrality", "sketch", F.inline("buckets")
    ).withColumns(
        {"load": F.lit(1 / block_docs), "blocks": F.ceil(F.col("size") / block_docs)}
    )
    return link_groups(members, ["sketch"], partial(_build_sketch_matcher, scheme))


def _verify_links(
    cluster_members: DataFrame,
    texts: DataFrame,
    scheme: SimilarityScheme,
    block_docs: int,
) -> DataFrame:
    load = F.greatest(F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / block_docs))
    candidates = materialize(
        cluster_members.select(
            F.col("component").alias("group"),
            "node",
            "centrality",
            "sketch",
            load.alias("load"),
        )
    )
    block_counts = candidates.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks")
    )
    non_blank_texts = texts.filter(
        F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]")
    )
    members = materialize(
        join_to_documents(
            non_blank_texts, skew_join(candidates, block_counts, "group"), "node"
        )
    )
    return link_groups(
        members, ["sketch", "text"], partial(_build_jaccard_matcher, scheme)
    )


def _build_sketch_matcher(
    scheme: SimilarityScheme, sketches: Sequence[bytes]
) -> Matcher:
    sketch_words = np.frombuffer(b"".join(sketches), np.uint64).reshape(
        len(sketches), -1
    )
    return (
        lambda i, candidates: scheme.estimate(sketch_words[i], sketch_words[candidates])
        >= scheme.sketch_cutoff
    )


def _build_jaccard_matcher(
    scheme: SimilarityScheme, sketches: Sequence[bytes], texts: Sequence[bytes]
) -> Matcher:
    sketch_matcher = _build_sketch_matcher(scheme, sketches)
    shingle_sets = [scheme.shingles(text) for text in texts]

    def match_candidates(i: int, candidates: np.ndarray) -> np.ndarray:
        is_match = sketch_matcher(i, candidates)
        if is_match.any():
            is_match[is_match] = scheme.confirm(
                shingle_sets[i], [shingle_sets[j] for j in candidates[is_match]]
            )
        return is_match

    return match_candidates
