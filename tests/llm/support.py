"""Sample data and synthetic text helpers for testing the training-data operators."""

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import tiktoken

from cupel.llm.pieces import SPLIT_PATTERN
from cupel.llm.vocabulary import load_vocabulary
from tests.support import data_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_folder(scale) / f"{table}.parquet").to_pylist()


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(count)]


def reference_encoder() -> Callable[[str], list[int]]:
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": load_vocabulary().ranks}
    return tiktoken.Encoding("check", special_tokens={}, **options).encode_ordinary
