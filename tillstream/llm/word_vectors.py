"""Word vectors trained by random indexing (Kanerva et al., 2000), and pooling into document features.

Each word has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours across the corpus. Words are hashed into a fixed number of slots, so the table size
is independent of the corpus. Sums are order-independent, so each task aggregates its own partition.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import ship_package, utf8_text, values_of

# Preserve case and treat runs of symbols as words: all caps and heavy punctuation indicate low-quality text.
_WORD = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")
_SIGNS = (1, -1, 1, -1)
_PAIR_BATCH_SIZE = 2**19
_WORD_BATCH_SIZE = 2**13
# Smooth the means with this many extra average words, since estimates from short texts are noisy.
_PRIOR_WORDS = 16
# Adjacent words whose vectors are closer than this count as repeats; unrelated words are about 2 apart.
_ECHO_DISTANCE = 0.5


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per slot, centred so that the frequency-weighted mean is zero."""

    table: np.ndarray

    @property
    def spreads(self) -> np.ndarray:
        """Scales for the ``pool`` features that give each scalar feature the same weight as the whole mean vector."""
        dimensions = self.table.shape[1]
        return np.append(np.ones(dimensions), [dimensions**0.5] * 2)

    def pool(self, text: bytes) -> np.ndarray | None:
        """Return the mean word vector plus pairwise similarity and repetition scores, or None if there are no words."""
        word_slots = _hash_words_to_slots(text, len(self.table))
        if not len(word_slots):
            return None
        total = np.zeros(self.table.shape[1])
        sum_squares = 0.0
        repeats = 0
        for start in range(0, len(word_slots), _WORD_BATCH_SIZE):
            vectors = self.table.take(
                word_slots[start : start + _WORD_BATCH_SIZE + 1], axis=0
            )
            batch = vectors[:_WORD_BATCH_SIZE]
            diffs = np.diff(vectors, axis=0)
            total += batch.sum(axis=0)
            sum_squares += float(np.einsum("ij,ij->", batch, batch))
            repeats += np.count_nonzero(
                np.einsum("ij,ij->i", diffs, diffs) < _ECHO_DISTANCE**2
            )
        count = len(word_slots) + _PRIOR_WORDS
        return (
            np.append(
                total,
                [
                    (total @ total - sum_squares) / len(word_slots),
                    np.sqrt(repeats * count),
                ],
            )
            / count
        )


def train_word_vectors(
    documents: DataFrame, slots: int = 2**15, dimensions: int = 48
) -> WordVectors:
    """Train word vectors on all adjacent word pairs. Only the per-slot totals are collected to the driver.

    Each word vector combines its context vector and its index vector in equal parts, which separates words
    with similar contexts. The index vector is rotated so that two words that always co-occur stay distinct.
    """
    ship_package(documents.sparkSession)
    names = ["count", *(f"sum_{dimension}" for dimension in range(dimensions))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _context_sums(
            (text for batch in batches for text in values_of(batch[0])),
            slots,
            dimensions,
        )
        seen_slots = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([seen_slots, *sums[seen_slots].T], names=["slot", *names])

    partials = documents.select(utf8_text()).mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in ["slot", *names])
    )
    totals = (
        partials.groupBy("slot")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    sums = np.zeros((slots, len(names)))
    sums[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in names]
    )

    counts = sums[:, :1]
    weights = sums[:, 0] / max(1, sums[:, 0].sum())
    contexts = sums[:, 1:] / np.maximum(counts, 1)
    index_vectors = np.zeros((slots, dimensions))
    for sign, positions in zip(
        _SIGNS, _index_vector_positions(slots, dimensions), strict=True
    ):
        index_vectors[np.arange(slots), positions] += sign
    vectors = _l2_normalize(np.roll(index_vectors, 1, axis=1)) + _l2_normalize(
        contexts - weights @ contexts
    ) * (counts > 0)
    return WordVectors((vectors - weights @ vectors).astype(np.float32))


def _hash_words_to_slots(text: bytes, slots: int) -> np.ndarray:
    return np.fromiter(map(crc32, _WORD.findall(text)), np.int64) % slots


def _index_vector_positions(slots: int, dimensions: int) -> np.ndarray:
    """Return the position of each sign in each slot's index vector, with shape (signs, slots)."""
    block_size = dimensions // len(_SIGNS)
    return (
        np.random.default_rng(0).integers(block_size, size=(len(_SIGNS), slots))
        + block_size * np.arange(len(_SIGNS))[:, None]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _neighbour_pairs(
    texts: Iterable[bytes], slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the slots of adjacent (word, neighbour) pairs in both directions, batched across texts."""
    words, neighbours, count = [], [], 0
    for text in texts:
        word_slots = _hash_words_to_slots(text, slots)
        words += [word_slots[:-1], word_slots[1:]]
        neighbours += [word_slots[1:], word_slots[:-1]]
        if (count := count + 2 * len(word_slots) + 2) >= _PAIR_BATCH_SIZE:
            yield np.concatenate(words), np.concatenate(neighbours)
            words, neighbours, count = [], [], 0
    if words:
        yield np.concatenate(words), np.concatenate(neighbours)


def _context_sums(texts: Iterable[bytes], slots: int, dimensions: int) -> np.ndarray:
    """Return one row per slot: the neighbour count, followed by the sum of the neighbours' index vectors."""
    sums = np.zeros((slots, 1 + dimensions), np.int64)
    index_positions = _index_vector_positions(slots, dimensions)
    for words, neighbours in _neighbour_pairs(texts, slots):
        sums[:, 0] += np.bincount(words, minlength=slots)
        for sign, positions in zip(_SIGNS, index_positions, strict=True):
            np.add.at(
                sums.reshape(-1),
                words * (1 + dimensions) + 1 + positions[neighbours],
                sign,
            )
    return sums
