"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns each distinct block an integer id (the
``name`` column). Adjacent ids are then paired and assigned new ids in the same way, halving each
text until one id remains. Texts get the same final id if and only if they are equal: hashes are
used only for partitioning, so collisions cannot cause false matches. No shuffled row is larger than
a block, regardless of text length. Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cupel.llm.rows import (
    join_to_documents,
    document_key,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from cupel.operators.joins import skew_join
from cupel.operators.summaries import union_all
from cupel.sources.scratch import materialize

_WHITESPACE = " \t\n\x0b\f\r"
_NUM_BUCKETS = 1 << 20
"""Number of independently sorted buckets. Ids are interleaved across buckets."""
_RUN_LENGTH = 128
"""Values that occur more often than this are salted across several buckets."""
_MAX_BUCKETS_PER_VALUE = 4096
_MAX_SALTED_VALUES = 100_000
"""Caps the broadcast size. Any value past the cap accounts for under 1/100,000 of the rows."""


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignored: str = _WHITESPACE,
    block_bytes: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts that are identical after removing the ``ignored`` characters.

    Each group keeps the row with the longest original text, breaking ties by smallest id.
    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    (of the normalised text) and ``identity``, a key shared by equal texts within one call.

    Null texts are treated as empty, and empty texts form one group. Null ids sort last in ties.
    Repeated rows are all counted and get the same result. Other columns are not read.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    width_observation = Observation()
    blocks = _split_into_blocks(
        docs, F.col(id_column), null_to_empty(text_column), ignored, block_bytes
    )
    level = _assign_value_ids(blocks, width_observation)
    doc_keys = level.filter("place = 0").select("doc")

    content_keys = [level.filter("width = 1").select("doc", _content_key(0)).distinct()]
    for height in range(
        1, ((width_observation.get["width"] or 1) - 1).bit_length() + 1
    ):
        level = _assign_value_ids(_pair_adjacent_ids(level.filter("width > 1")))
        content_keys.append(
            level.filter("width = 1").select("doc", _content_key(height))
        )

    members = materialize(
        skew_join(doc_keys, union_all(content_keys), "doc").select("doc.*", "identity")
    )
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), F.isnull("id").alias("unnamed"), "id"
    )
    groups = members.groupBy("identity").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "identity").select(
        F.col("id").alias(id_column),
        F.col("best.id").alias("keep_id"),
        "group_size",
        (sort_key == F.col("best")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "identity",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged: one document per group.

    Rows with the same id and text count as one document and are kept or dropped together.
    """
    packed = pack_columns(
        docs, doc_id=document_key(id_column, text_column), text=F.col(text_column)
    )
    duplicate_ids = (
        find_exact_duplicates(packed, **options).filter("NOT kept").select("doc_id")
    )
    return unpack_columns(
        join_to_documents(packed, duplicate_ids, "doc_id", "left_anti")
    )


def _split_into_blocks(
    docs: DataFrame, doc_id: Column, text: Column, ignored: str, block_bytes: int
) -> DataFrame:
    """Return one row per block: ``doc``, index (``place``), block count (``width``), ``value``."""
    normalised = text
    for character in ignored:
        normalised = F.replace(normalised, F.lit(character))
    texts = docs.select(
        doc_id.alias("id"),
        F.length(text).alias("length"),
        normalised.cast("binary").alias("bytes"),
    )
    # The digest distinguishes the blocks of different texts that share a document id.
    with_block_counts = texts.select(
        F.struct("id", "length", F.unhex(F.sha2("bytes", 256)).alias("digest")).alias(
            "doc"
        ),
        F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1))
        .cast("int")
        .alias("width"),
        "bytes",
    )
    exploded = with_block_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    value = F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes)
    return exploded.select("doc", "place", "width", value.alias("value"))


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent ids. A trailing unpaired id is paired with null."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return level.groupBy(
        "doc",
        F.shiftright("place", 1).alias("place"),
        F.shiftright(F.col("width") + 1, 1).alias("width"),
    ).agg(F.struct(left.alias("left"), right.alias("right")).alias("value"))


def _assign_value_ids(
    df: DataFrame, width_observation: Observation | None = None
) -> DataFrame:
    """Replace each ``value`` with an integer id (``name``), one per distinct value.

    The id is derived from the value's rank in its bucket (``lane``). Hot values are salted across
    several buckets, then one representative row per bucket is used to resolve them to the smallest id.
    """
    hashed = df.withColumn("hash", F.xxhash64("value"))
    num_salts = F.least(
        F.ceil(F.col("count") / _RUN_LENGTH), F.lit(_MAX_BUCKETS_PER_VALUE)
    )
    hot_keys = (
        hashed.groupBy("hash")
        .count()
        .filter(F.col("count") > _RUN_LENGTH)
        .orderBy(F.desc("count"), "hash")
        .limit(_MAX_SALTED_VALUES)
        .select("hash", num_salts.alias("spread"))
    )
    salt = F.pmod(F.xxhash64("doc", "place"), "spread")
    bucketed = hashed.join(F.broadcast(hot_keys), "hash", "left").withColumn(
        "lane", F.pmod(F.xxhash64("hash", salt), _NUM_BUCKETS)
    )

    bucket_window = Window.partitionBy("lane").orderBy("value")
    is_representative = F.isnotnull("spread") & (
        F.rank().over(bucket_window) == F.row_number().over(bucket_window)
    )
    ranked = bucketed.select(
        "doc",
        "place",
        "width",
        (
            F.dense_rank().over(bucket_window).cast("long") * _NUM_BUCKETS
            + F.col("lane")
        ).alias("name"),
        F.when(is_representative, F.col("value")).alias("value"),
    )
    if width_observation is not None:
        ranked = ranked.observe(width_observation, F.max("width").alias("width"))
    ranked = materialize(ranked)

    canonical_ids = ranked.filter(F.isnotnull("value")).select(
        "name", F.min("name").over(Window.partitionBy("value")).alias("agreed")
    )
    return skew_join(ranked.drop("value"), canonical_ids, "name", "left").select(
        "doc", "place", "width", F.coalesce("agreed", "name").alias("name")
    )


def _content_key(height: int) -> Column:
    return F.struct(F.lit(height).alias("height"), "name").alias("identity")
