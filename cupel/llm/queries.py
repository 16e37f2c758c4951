"""Queries that run each operator on a full raw table: ``documents``, ``pages`` or ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.bpe import encode_texts
from cupel.llm.exact_duplicates import find_exact_duplicates
from cupel.llm.language import fit_language_model, identify_languages
from cupel.llm.main_text import extract_main_text
from cupel.llm.mixing import mix_sources, assign_cyclic_weights, word_count
from cupel.llm.near_duplicates import find_near_duplicates
from cupel.llm.neighbours import build_index, search_index
from cupel.llm.odd_sketch import SimilarityScheme
from cupel.llm.repeated_lines import remove_repeated_lines
from cupel.llm.surrogates import replace_personal_data
from cupel.llm.vocabulary import load_vocabulary
from cupel.sources.scratch import materialize

SOURCE_WEIGHTS = [3, 1, 2]
MIX_LIMITS = {"total_share": 1.5, "max_repeats": 2}

EXAMPLE_KEY = "example key for invented data"
"""Key for reproducible surrogates on sample data. Pass a secret key for real data."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return search_index(build_index(vectors), queries, 20, exclude_own_id=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken from each document when sources weigh 3, 1, 2 and share 150% of all words."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    weights = assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    mixed = mix_sources(sizes, weights, F.col("size"), **MIX_LIMITS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_with_digests(docs: DataFrame) -> DataFrame:
    """Tokenize documents into ``token_ids`` and add digests for round-trip validation."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityScheme(shingle_words=3, threshold=0.85))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language identification training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_texts(
    spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY
) -> DataFrame:
    """Return every document with PII replaced by surrogates, along with the surrogates' spans."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents")["doc_id", "text"], key
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line window that occurs earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    )
