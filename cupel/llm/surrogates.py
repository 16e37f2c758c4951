"""Pseudonymisation of PII and credentials with realistic surrogates derived from a secret key.

A single mapping covers the whole corpus. All spellings of an entity map to the same surrogate, so
references to the same person stay consistent. Collision checks ensure that no two entities share a
surrogate and that no surrogate matches a real entity in the corpus. Uses only built-in Spark
functions.
"""

from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.entities import (
    GIVEN_NAMES,
    NAME,
    SURNAME,
    GivenNames,
    canonical_value,
    find_names,
    classify_mention,
    build_mention_pattern,
)
from cupel.llm.rows import (
    join_to_documents,
    repartition_for_compute,
    evaluate_once,
    pack_columns,
    unpack_columns,
)
from cupel.llm.surrogate_values import (
    ATTEMPTS_PER_DRAW,
    generate_candidate,
    apply_mention_format,
)
from cupel.operators.joins import skew_join
from cupel.operators.ranking import deduplicate
from cupel.operators.summaries import union_all
from cupel.sources.scratch import materialize, save

_ENTITY_KEY = ["kind", "value"]
_MIN_ROWS_PER_TASK = 1000
"""Number of entities at which candidate generation outweighs task startup overhead."""
_SPANS_TYPE = "array<struct<start: bigint, length: int, kind: string>>"


def replace_personal_data(
    docs: DataFrame,
    key: str,
    *,
    given_names: GivenNames = GIVEN_NAMES,
    text_column: str = "text"
) -> DataFrame:
    """Replace names, addresses, account numbers and secrets in every text with surrogates.

    Detects person names; street, email, IP and MAC addresses; phone, card, IBAN and social security
    numbers; and access tokens, passwords and private keys. Surrogates preserve the format, letter
    case and script of the original, and the gender of given names. If a text contains a person's
    full name, each part of the name is replaced throughout that text. Output is deterministic for a
    given key and corpus, regardless of partitioning. Anyone with access to the key or to this job's
    Spark query plans can test guessed values against the surrogates.

    Returns every row with its rewritten text, ``n_entities`` and ``entities`` (zero-based ``start``,
    ``length`` and ``kind`` of each surrogate in the new text), overwriting columns of the same
    names. Texts that are null, empty or contain no entities are unchanged. Identical texts get
    identical results, and no id column is required.
    """
    if not key:
        raise ValueError("surrogates need a key")
    packed = pack_columns(
        docs, content=F.unhex(F.sha2(F.col(text_column).cast("string"), 256))
    )
    text = F.col("row")[text_column].cast("string")

    detections = materialize(_find_mentions(packed, text, given_names))
    distinct_mentions = materialize(_get_distinct_mentions(detections))
    entities = distinct_mentions.groupBy(*_ENTITY_KEY).agg(
        F.min("style").alias("style")
    )
    surrogate_mapping = assign_surrogates(
        entities, sha256(key.encode()).hexdigest(), given_names
    )
    replacements = skew_join(distinct_mentions, surrogate_mapping, _ENTITY_KEY).select(
        "mention",
        "kind",
        apply_mention_format(
            *map(F.col, ("mention", "kind", "value", "surrogate"))
        ).alias("replacement"),
    )

    with_edits = join_to_documents(
        packed, _build_edits(detections, replacements), "content", "left"
    )
    segments = F.zip_with(
        F.split(text, build_mention_pattern(F.col("name_words"))),
        "replacements",
        lambda gap, replacement: F.concat_ws("", gap, replacement),
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return unpack_columns(
        with_edits,
        **{
            text_column: F.when(F.isnull("spans"), text).otherwise(
                F.array_join(segments, "")
            )
        },
        n_entities=F.size(spans),
        entities=spans,
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``. Names require a ``style``.

    Each draw generates a few candidates per pending entity and discards those that match a real
    value or an assigned surrogate. The rest are deduplicated so that each belongs to one entity,
    and each entity keeps its earliest remaining attempt. The candidate space grows in later draws,
    so every entity is eventually assigned a surrogate.
    """
    pending = save(entities)
    reserved = pending.rows.select("kind", F.col("value").alias("surrogate"))
    assignments = []
    for first_attempt in count(0, ATTEMPTS_PER_DRAW):
        attempts = F.explode(
            F.sequence(
                F.lit(first_attempt), F.lit(first_attempt + ATTEMPTS_PER_DRAW - 1)
            )
        )
        input_columns = map(F.col, ("kind", "value", "style", "attempt"))
        candidates = materialize(
            repartition_for_compute(
                pending.rows,
                *_ENTITY_KEY,
                most_tasks=1 + pending.count // _MIN_ROWS_PER_TASK,
            )
            .withColumn("attempt", attempts)
            .withColumn(
                "surrogate", generate_candidate(key, *input_columns, given_names)
            )
        )
        available = skew_join(candidates, reserved, ["kind", "surrogate"], "left_anti")
        unique_candidates = deduplicate(
            available, ["kind", "surrogate"], ["attempt", "value"]
        )
        assigned = materialize(
            deduplicate(unique_candidates, _ENTITY_KEY, ["attempt"]).select(
                *_ENTITY_KEY, "surrogate"
            )
        )
        assignments.append(assigned)
        pending = save(pending.rows.join(assigned, _ENTITY_KEY, "left_anti"))
        if pending.count == 0:
            return union_all(assignments)
        reserved = reserved.unionByName(assigned.drop("value"))


def _find_mentions(
    packed: DataFrame, text: Column, given_names: GivenNames
) -> DataFrame:
    """Return the ``names``, ``mentions`` and ``gaps`` of each distinct text that has entities."""
    with_names = packed.select(
        "content",
        text.alias("text"),
        evaluate_once(find_names(text, given_names)).alias("names"),
    )
    pattern = build_mention_pattern(F.col("names.word"))
    with_mentions = with_names.withColumn(
        "mentions", evaluate_once(F.regexp_extract_all("text", pattern, 0))
    )
    gap_lengths = F.transform(F.split("text", pattern), lambda gap: F.length(gap))
    detections = with_mentions.filter(F.size("mentions") > 0).select(
        "content", "names", "mentions", gap_lengths.alias("gaps")
    )
    return deduplicate(detections, ["content"], ["content"])


def _get_distinct_mentions(detections: DataFrame) -> DataFrame:
    """Return each distinct ``mention`` with its ``kind``, canonical ``value`` and name ``style``."""
    styles = detections.select(F.inline("names")).withColumnRenamed("word", "mention")
    mentions = detections.select(F.explode("mentions").alias("mention"))
    distinct_mentions = (
        union_all([mentions, styles])
        .groupBy("mention")
        .agg(F.min("style").alias("style"))
    )
    return distinct_mentions.withColumn(
        "kind", classify_mention(F.col("mention"))
    ).withColumns(
        {
            "value": canonical_value(F.col("mention"), F.col("kind")),
            "style": F.when(F.col("kind") == NAME, F.coalesce("style", F.lit(SURNAME))),
        }
    )


def _build_edits(detections: DataFrame, replacements: DataFrame) -> DataFrame:
    """Return each text's ordered ``replacements`` and their ``spans`` in the rewritten text."""
    mentions = detections.select(
        "content", F.posexplode(F.arrays_zip("mentions", "gaps")).alias("place", "at")
    ).selectExpr("content", "place", "at.mentions AS mention", "at.gaps AS gap")
    length = F.length("replacement")
    end = F.sum(F.col("gap") + length).over(
        Window.partitionBy("content").orderBy("place")
    )
    span = F.struct((end - length).alias("start"), length.alias("length"), "kind")
    edits = (
        skew_join(mentions, replacements, "mention")
        .select("content", F.struct(span.alias("span"), "replacement").alias("edit"))
        .groupBy("content")
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )
    return edits.join(detections, "content").selectExpr(
        "content",
        "names.word AS name_words",
        "edits.replacement AS replacements",
        "edits.span AS spans",
    )
