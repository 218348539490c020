"""Word shingling, MinHash signatures, and pairwise comparison of the texts in one bounded tile."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_digest, xxh3_128_digest

# A band is four 16-bit MinHash values, so it fits in one 64-bit integer.
_ROWS_PER_BAND = 4
_SHINGLE_BATCH_SIZE = 1024
_MATRIX_CELLS = 2**22
# Fibonacci hashing: 2**64 and 2**32 divided by the golden ratio. These odd multipliers mix low bits into high bits.
_SPREAD_64 = np.uint64(0x9E3779B97F4A7C15)
_SPREAD_32 = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH scheme that matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all words of a shorter text. Banding and signature verification each have a false negative
    rate below ``miss_rate`` for pairs exactly at the threshold, and a far lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must lie between 1 and 100."
            )
        if self.min_shared_bands < 1:
            raise ValueError(
                f"{self.bands} bands would miss too many pairs at {self.percent}%; use more."
            )

    @cached_property
    def min_shared_bands(self) -> int:
        """Lower bound on the number of bands two matching texts share, given ``miss_rate``."""
        return _binomial_lower_bound(
            self.bands, (self.percent / 100) ** _ROWS_PER_BAND, self.miss_rate
        )

    @cached_property
    def min_shared_minima(self) -> int:
        """Lower bound on the number of MinHash values two matching texts share, given ``miss_rate``."""
        return _binomial_lower_bound(
            self.bands * _ROWS_PER_BAND, self.percent / 100, self.miss_rate
        )

    @cached_property
    def _hash_family(self) -> tuple[np.ndarray, np.ndarray]:
        """Multipliers and increments of the multiply-add hash functions, seeded to be identical in every process."""
        coeffs = np.random.default_rng(0).integers(
            2**32, size=(2, self.bands * _ROWS_PER_BAND), dtype=np.uint32
        )
        return coeffs[0] | 1, coeffs[1]

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.frombuffer(
            b"".join(map(xxh3_64_digest, text.lower().split())), "<u8"
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = hashes * _SPREAD_64 + word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[_run_starts(hashes)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature: a 16-bit digest of the minimum under each hash function."""
        multipliers, increments = self._hash_family
        keys = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            hashed += increments
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return (minima * _SPREAD_32 >> 16).astype("<u2")

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the shingle count, a 128-bit fingerprint of the shingle set, and the LSH bucket of each band."""
        shingles = self.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            self.signature(shingles).view("<i8"),
        )

    def linked_groups(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Label each shingle set with the smallest index in its connected component of matching sets.

        Pairs are filtered by signature first, then confirmed by the exact Jaccard similarity of their sets.
        """
        if len(shingle_sets) < 2:
            return np.arange(len(shingle_sets))
        offsets = np.arange(self.bands * _ROWS_PER_BAND) << 16
        matches = (
            _overlaps([offsets + self.signature(shingles) for shingles in shingle_sets])
            >= self.min_shared_minima
        )
        np.fill_diagonal(matches, False)
        if len(candidates := np.flatnonzero(matches.any(axis=1))):
            shared = _overlaps([shingle_sets[index] for index in candidates])
            sizes = np.array([len(shingle_sets[index]) for index in candidates])
            matches[np.ix_(candidates, candidates)] &= 100 * shared >= self.percent * (
                sizes[:, None] + sizes - shared
            )
        return _component_labels(matches)


def union_shingles(shingle_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
    """Return the union of the sets, with the core shingles (those in every set) first, and the core count."""
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    is_core = counts == len(shingle_sets)
    return np.concatenate([shingles[is_core], shingles[~is_core]]), int(is_core.sum())


def _binomial_lower_bound(trials: int, probability: float, miss_rate: float) -> int:
    """Return the largest count such that P(X < count) <= ``miss_rate`` for a binomial variable X."""
    if probability == 1:
        return trials
    cdf = 0.0
    for count in range(trials):
        log_comb = math.log(math.comb(trials, count))
        cdf += math.exp(
            log_comb
            + count * math.log(probability)
            + (trials - count) * math.log1p(-probability)
        )
        if cdf > miss_rate:
            return count
    return trials


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def _overlaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes (valid off the diagonal) as a matrix product over repeated elements."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_start = _run_starts(elements[order])
    is_repeated = ~(is_start & np.roll(is_start, -1))
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_repeated]
    ]
    columns = np.cumsum(is_start[is_repeated]) - 1
    n_columns = int(is_start[is_repeated].sum())

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    batch_size = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
