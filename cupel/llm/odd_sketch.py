"""Shingle sets, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit per MinHash sample. Samples shared by two documents cancel in the XOR of
their sketches, so its population count measures only their symmetric difference. This makes the
sketch compact and accurate at high similarities: 512 samples are compared in 128 bytes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

_SHINGLES_PER_PASS = 128
_FALSE_NEGATIVE_RATE = 1e-5
"""Maximum probability that a pair exactly at the threshold shares no band."""
_Z_SCORE = 4.75
"""A pair exactly at the threshold fails the sketch filter with a probability of about 1e-6."""


@dataclass(frozen=True)
class SimilarityScheme:
    """Shingling and hashing parameters, and the Jaccard threshold at which two texts match."""

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 512
    sketch_bits: int = 1024
    bands: int = 40
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.sketch_bits % 64 or not 0 < self.bands <= self.samples:
            raise ValueError(
                "sketches are whole 64-bit words, and each band needs a sample"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of samples per band that meets the false negative rate, or else 1."""
        candidate_sizes = range(1, self.samples // self.bands + 1)
        valid_sizes = (
            r
            for r in candidate_sizes
            if (1 - self.threshold**r) ** self.bands <= _FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    @cached_property
    def sketch_cutoff(self) -> float:
        """The estimated similarity below which a pair is almost certainly under the threshold."""
        num_bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - self.threshold)
        parity_bias = math.exp(-2 * expected_flips / num_bits)
        variance = num_bits / 4 * (
            1 - parity_bias**2
        ) + parity_bias**2 * expected_flips * (2 * self.threshold - 1)
        return float(
            self._similarity(
                num_bits / 2 * (1 - parity_bias) + _Z_SCORE * math.sqrt(variance)
            )
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.samples, dtype="u4"
            )
            | 1
        )

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.arange(self.samples, dtype=np.uint64) << 32

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a UTF-8 text's word n-grams.

        The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words produces one shingle, and a text without words produces none.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = _splitmix64_finalise(hashes[:-1]) + word_hashes[offset:]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def min_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash samples of a non-empty shingle set, each hashed with its index."""
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_values = np.full(self.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_PASS):
            permuted = values[start : start + _SHINGLES_PER_PASS] * self._multipliers
            np.minimum(min_values, permuted.min(axis=0), out=min_values)
        return _splitmix64_finalise(self._slots | min_values)

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        banded = samples[: self.bands * self.band_rows].reshape(self.bands, -1)
        return banded.sum(axis=1).astype(np.int64)

    def sketch(self, samples: np.ndarray) -> bytes:
        bit_indices = (samples % self.sketch_bits).astype(np.intp)
        return np.packbits(
            np.bincount(bit_indices, minlength=self.sketch_bits) & 1
        ).tobytes()

    def estimate(self, sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate a sketch's Jaccard similarity to each candidate, all given as 64-bit words."""
        return self._similarities[np.bitwise_count(candidates ^ sketch).sum(axis=1)]

    def confirm(self, shingles: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Check each candidate's exact Jaccard similarity against the threshold.

        All shingle sets must be non-empty.
        """
        sizes = np.fromiter(map(len, candidates), np.int64)
        concatenated = np.concatenate(candidates)
        is_shared = (
            shingles.take(shingles.searchsorted(concatenated), mode="clip")
            == concatenated
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        union_sizes = len(shingles) + sizes - intersection_sizes
        return (
            intersection_sizes * self._ratio.denominator
            >= union_sizes * self._ratio.numerator
        )

    @cached_property
    def _similarities(self) -> np.ndarray:
        return self._similarity(np.arange(self.sketch_bits + 1))

    def _similarity(self, hamming_distance):
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
