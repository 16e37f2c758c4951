"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised in parallel. A chunk may start
in the middle of a piece (pre-token), but two scans agree after their first shared boundary, so they
are stitched at a shared boundary. BPE merges are then applied to the distinct pieces in each batch.
Texts that fit in a single chunk need no stitching and are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.pieces import PreTokenizer
from cupel.llm.rows import batch_rows, map_rows, sanitize_utf8, get_column_type
from cupel.llm.vocabulary import Vocabulary

_BYTES_PER_BATCH = 3 << 20
_ROWS_PER_DECODE_BATCH = 512


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row's full text and return its id and ``token_ids``, without special tokens.

    The token ids match a single sequential scan, regardless of chunk size and overlap. Null and
    empty texts produce no tokens. Rows with null ids and duplicate rows are encoded as usual; other
    columns are not read. With ``round_trip``, the same task also decodes the token ids into a
    binary ``decoded`` column. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError("chunks need a positive size and an overlap of zero or more")
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    needs_chunking = (F.octet_length("text") > chunk_chars) & (
        F.length("text") > chunk_chars
    )
    pre_tokenizer = PreTokenizer()
    scanned_df = _scan_chunks(
        texts.filter(needs_chunking), pre_tokenizer, chunk_chars, overlap_chars
    )

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_rows(rows, _BYTES_PER_BATCH):
            doc_ids, *columns = zip(*batch)
            encoded = _encode_batch(*columns, pre_tokenizer, vocabulary)
            decoded = [vocabulary.decode(encoded).to_pylist()] if round_trip else []
            yield from zip(
                doc_ids, (ids.values.to_numpy().copy() for ids in encoded), *decoded
            )

    combined_df = texts.filter(~needs_chunking).unionByName(
        scanned_df, allowMissingColumns=True
    )
    schema = f"`{id_column}` {get_column_type(texts, 'id')}, token_ids array<int>"
    return map_rows(
        combined_df,
        encode_partition,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode_tokens(token_ids: str | Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated bytes; return null for a null array or a null/unknown id."""

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, len(id_lists), _ROWS_PER_DECODE_BATCH)
        return pa.concat_arrays(
            [
                vocabulary.decode(id_lists[n:][:_ROWS_PER_DECODE_BATCH])
                for n in batch_starts
            ]
        )

    return decode(token_ids)


def _scan_chunks(
    texts: DataFrame, pre_tokenizer: PreTokenizer, size: int, overlap: int
) -> DataFrame:
    """Pre-tokenise texts by chunk, adding ``scans`` with each chunk's confirmed piece boundaries."""
    chunk_pattern = F.lit(f"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+")
    chunks = texts.withColumn("digest", F.sha2("text", 256)).select(
        "id",
        "digest",
        F.posexplode(F.regexp_extract_all("text", chunk_pattern)).alias(
            "place", "chunk"
        ),
    )

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, chunk_index, chunk, row_count in rows:
            bounds = (chunk_index * size + pre_tokenizer.scan(chunk)).astype(np.int32)
            yield doc_id, digest, row_count, chunk_index, chunk[:size], bounds

    # The aggregation shuffles chunks across all tasks and collapses duplicate rows.
    scanned_df = map_rows(
        chunks.groupBy(*chunks.columns).count(),
        scan_partition,
        f"id {get_column_type(texts, 'id')}, digest string, copies long, "
        "place int, text string, bounds array<int>",
    )
    grouped_df = scanned_df.groupBy("id", "digest", "copies").agg(
        F.sort_array(F.collect_list(F.struct("place", "text", "bounds"))).alias(
            "chunks"
        )
    )
    return grouped_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "id",
        F.array_join("chunks.text", "").alias("text"),
        F.col("chunks.bounds").alias("scans"),
    )


def _encode_batch(
    texts: Sequence[str],
    all_scans: Sequence,
    pre_tokenizer: PreTokenizer,
    vocabulary: Vocabulary,
) -> pa.LargeListArray:
    """Pack the pieces of all texts into one Arrow array and encode each distinct piece once."""
    data, piece_starts = bytearray(), []
    for text, scans in zip(texts, all_scans):
        text_bytes = text.encode()
        char_offsets = np.flatnonzero(
            np.frombuffer(text_bytes, np.uint8) & 0xC0 != 0x80
        )
        bounds = pre_tokenizer.stitch(text, () if scans is None else scans)
        piece_starts.append(len(data) + char_offsets[bounds[:-1]])
        data += text_bytes
    offsets = np.concatenate([*piece_starts, [len(data)]])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()

    encoded = vocabulary.encode(pieces.dictionary).take(pieces.indices)
    doc_offsets = encoded.offsets.take(np.cumsum([0, *map(len, piece_starts)]))
    return pa.LargeListArray.from_arrays(doc_offsets, encoded.values)
