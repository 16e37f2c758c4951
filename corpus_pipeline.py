"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the session's shared
checkpoint directory and read by the next stage, so losing an executor recomputes at most part of
one stage. All stages except the last preserve their input columns, and all accept empty input.
See the operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.language import fit_language_model, filter_identified_languages
from cupel.llm.mixing import assign_cyclic_weights, resample_sources, word_count
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.odd_sketch import SimilarityScheme
from cupel.llm.queries import (
    MIX_LIMITS,
    SOURCE_WEIGHTS,
    tokenize_with_digests,
    is_held_out,
    read_table,
)
from cupel.llm.repeated_lines import drop_repeated_lines
from cupel.sources.scratch import save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language."""
    return filter_identified_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    deduped_df = drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs, SimilarityScheme(shingle_words=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 3, 1, 2, sampling each document at most twice."""
    return resample_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count(), **MIX_LIMITS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for each sampled row, with digests of the ids and the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeats),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("bpe_tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the given folder.

    A stage's table is freed once the next is written, so at most two of them exist at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    prev_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if prev_checkpoint:
            prev_checkpoint.folder.remove()
        docs = checkpoint.rows
        prev_checkpoint = checkpoint
    return docs
