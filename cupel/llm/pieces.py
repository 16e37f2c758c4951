"""Pre-tokenization for byte-level BPE: split text into pre-tokens that are encoded independently."""

import sys
from collections.abc import Sequence

import numpy as np

# The split pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
# Letters and numbers added in Unicode 16.0, which are missing from Python 3.13's Unicode database.
_NEWER_CODE_POINTS = {
    _LETTER: """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4
        11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D
        16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0""".split(),
    _NUMBER: """10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9
        1E5F1-1E5FA""".split(),
}
_UNSTABLE_BOUNDARY_PIECES = 2
"""Number of trailing pre-tokens in a chunk whose boundaries may depend on the text that follows."""


class PreTokenizer:
    """Vectorized equivalent of ``SPLIT_PATTERN`` that compares the classes of adjacent characters.

    Uses a few array operations per text instead of one regex match per pre-token.
    """

    def __init__(self):
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._classes = np.full(len(characters), _OTHER, np.uint8)
        self._classes[np.strings.isnumeric(characters)] = _NUMBER
        self._classes[np.strings.isalpha(characters)] = _LETTER
        self._classes[np.strings.isspace(characters)] = _BLANK
        # Python treats the four ASCII separators as whitespace, but Unicode does not.
        self._classes[0x1C:0x20] = _OTHER
        for char_class, hex_ranges in _NEWER_CODE_POINTS.items():
            for hex_range in hex_ranges:
                endpoints = [int(endpoint, 16) for endpoint in hex_range.split("-")]
                self._classes[endpoints[0] : endpoints[-1] + 1] = char_class

    def bounds(self, text: str) -> np.ndarray:
        """Return the start offset of each pre-token, followed by the end offset of the text."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self._classes.take(code_points)
        is_last_whitespace = (classes[:-1] == _BLANK) & (classes[1:] != _BLANK)
        is_boundary = np.ones(len(code_points) + 1, bool)
        # Split off the last character of a whitespace run; a space attaches to the next pre-token.
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= is_last_whitespace
        if "'" in text:
            for offset in np.flatnonzero(
                is_boundary[:-1] & (code_points == ord("'"))
            ).tolist():
                for contraction in _CONTRACTIONS:
                    if text.startswith(contraction, offset):
                        (
                            is_boundary[offset + 1],
                            is_boundary[offset + len(contraction)],
                        ) = (False, True)
        return np.flatnonzero(is_boundary)

    def scan(self, chunk: str) -> np.ndarray:
        """Return the boundaries in a chunk that do not depend on the text that follows it."""
        bounds = self.bounds(chunk)
        return bounds[: max(1, len(bounds) - _UNSTABLE_BOUNDARY_PIECES)]

    def stitch(self, text: str, chunk_bounds: Sequence[np.ndarray]) -> np.ndarray:
        """Merge per-chunk boundaries into the boundaries of the full text.

        A chunk may start inside a pre-token, but it aligns with the previous chunk from their first
        shared boundary onward. If they share none (e.g. a pre-token is longer than the overlap),
        the chunk is rescanned from the last confirmed boundary.
        """
        parts, position = [], 0
        for bounds in chunk_bounds:
            sync_index = bounds.searchsorted(position)
            if sync_index == len(bounds) or bounds[sync_index] != position:
                sync_index = 0
                bounds = position + self.scan(text[position : bounds[-1]])
            parts.append(bounds[sync_index:-1])
            position = int(bounds[-1])
        return np.concatenate([*parts, position + self.bounds(text[position:])])
