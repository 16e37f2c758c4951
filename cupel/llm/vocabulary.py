"""Byte-level BPE vocabulary and the merge algorithms that encode pre-tokens as token ids."""

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NO_TOKEN = 2**31 - 1
_MAX_VECTORIZED_LENGTH = 64
"""Maximum pre-token length in bytes for vectorized merging (one merge per pre-token per step)."""


class Vocabulary:
    """BPE vocabulary in which each token's rank is also its id.

    Encoding starts from the individual bytes of a pre-token and repeatedly merges the adjacent pair
    that forms the lowest-ranked token, leftmost first, until no merge is possible.
    """

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._joined = np.array([*merges, (2**63 - 1, _NO_TOKEN)]).T.copy()

    def encode(self, pretokens: pa.LargeBinaryArray) -> pa.LargeListArray:
        """Return the token ids of each pre-token. Pre-tokens must be non-empty."""
        offsets = np.frombuffer(pretokens.buffers()[1], np.int64)[pretokens.offset :][
            : len(pretokens) + 1
        ]
        data = np.frombuffer(pretokens.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        sizes = np.diff(offsets)
        parent_indices = np.repeat(np.arange(len(pretokens)), sizes)
        is_short = sizes[parent_indices] <= _MAX_VECTORIZED_LENGTH

        encoded = list(
            self._merge_in_step(
                parent_indices[is_short], self._byte_ids[data[is_short]]
            )
        )
        for parent_index in np.flatnonzero(sizes > _MAX_VECTORIZED_LENGTH).tolist():
            ids = self._merge_long(pretokens[parent_index].as_py())
            encoded.append((np.full(len(ids), parent_index), ids))
        parent_indices, ids = map(np.concatenate, zip(*encoded))
        list_offsets = np.bincount(
            parent_indices + 1, minlength=len(pretokens) + 1
        ).cumsum()
        ordered_ids = ids[parent_indices.argsort(kind="stable")].astype(np.int32)
        return pa.LargeListArray.from_arrays(list_offsets, ordered_ids)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, returning null for a null list or a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        list_offsets = np.cumsum(
            [0, *pc.list_value_length(id_lists).fill_null(0).to_numpy()], dtype=np.int32
        )
        token_lists = pa.ListArray.from_arrays(
            list_offsets, self._tokens.take(pc.if_else(in_range, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    def _merge_in_step(
        self, parent_indices: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple]:
        """Run vectorized merges, yielding the indices and token ids of finished pre-tokens each step."""
        ranks = np.empty_like(ids)
        stale_positions = np.arange(len(ids))
        while len(ids):
            next_positions = np.minimum(stale_positions + 1, len(ids) - 1)
            pairs = ids[stale_positions] << 32 | ids[next_positions]
            pair_indices = self._pairs.searchsorted(pairs)
            is_adjacent = (
                parent_indices[stale_positions] == parent_indices[next_positions]
            ) & (stale_positions < next_positions)
            is_mergeable = is_adjacent & (self._pairs[pair_indices] == pairs)
            ranks[stale_positions] = np.where(
                is_mergeable, self._joined[pair_indices], _NO_TOKEN
            )

            starts = np.flatnonzero(np.diff(parent_indices, prepend=-1))
            best_merges = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            has_merge = best_merges >> 32 != _NO_TOKEN
            is_active = np.repeat(has_merge, np.diff(starts, append=len(ids)))
            yield parent_indices[~is_active], ids[~is_active]

            merge_positions = best_merges[has_merge] & 0xFFFFFFFF
            ids[merge_positions], is_active[merge_positions + 1] = (
                ranks[merge_positions],
                False,
            )
            parent_indices = parent_indices[is_active]
            ids = ids[is_active]
            ranks = ranks[is_active]
            merge_positions = is_active.cumsum()[merge_positions] - 1
            stale_positions = np.concatenate(
                (merge_positions[merge_positions > 0] - 1, merge_positions)
            )
        yield parent_indices, ids

    def _merge_long(self, pretoken: bytes) -> list[int]:
        """Apply the same merges using a heap, which takes near-linear time even for a million bytes."""
        get_rank, size = self.ranks.get, len(pretoken)
        stops = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = stops[start]
            if not start < middle < stop or stops[middle] != stop:
                continue
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_starts[start] : stop])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(pretoken[start : stops[stop]])) is not None
            ):
                heappush(heap, (rank, start, stops[stop]))
        return [
            self.ranks[pretoken[start:stop]] for start, stop in enumerate(stops) if stop
        ]


def load_vocabulary(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> Vocabulary:
    """Load a file of base64 tokens and ranks from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    fields = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes().split()
    )
    return Vocabulary(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )
