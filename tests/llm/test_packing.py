import math
import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import documents, read_texts
from tillstream.llm import queries
from tillstream.llm.bin_completion import best_fit_decreasing, complete_bins
from tillstream.llm.packing import assemble_sequences, tokenize_and_split, pack


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the minimum bin count using dynamic programming over subsets, tracking (bin count, last bin fill)."""
    best = [(1, 0)] + [(math.inf, 0)] * (2 ** len(lengths) - 1)
    for mask, (bin_count, fill) in enumerate(best):
        for index, length in enumerate(lengths):
            if not mask >> index & 1:
                candidate = (
                    (bin_count, fill + length)
                    if fill + length <= capacity
                    else (bin_count + 1, length)
                )
                best[mask | 1 << index] = min(best[mask | 1 << index], candidate)
    return best[-1][0]


def count_gapless_sequences(packed_df, capacity: int) -> int:
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert (
            offset == sum(lengths_by_sequence[sequence_id])
            and offset + length <= capacity
        )
        lengths_by_sequence[sequence_id].append(length)
    return len(lengths_by_sequence)


def test_bin_completion_is_optimal_for_small_inputs():
    rng, improved_count = Random(0), 0
    for _ in range(400):
        capacity = rng.choice([20, 61, 100])
        lengths = [
            rng.randint(capacity // 6, capacity * rng.choice([2, 2, 3]) // 4)
            for _ in range(10)
        ]
        bins = complete_bins(lengths, capacity)
        assert (
            sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert len(bins) == optimal_bin_count(lengths, capacity)
        improved_count += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert improved_count > 10


@pytest.mark.parametrize(
    "lengths", [[], [1] * 20_000, [4096] * 9, [2049] * 500, [1500] * 5000 + [7] * 50]
)
def test_bin_completion_handles_repeated_lengths(lengths):
    bins = complete_bins(lengths, 4096)
    assert sum(map(len, bins)) == len(lengths) and len(bins) == len(
        best_fit_decreasing(lengths, 4096)
    )


def test_rejects_length_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        complete_bins([11], 10)


def test_corpus_chunks_match_reference_and_packing_reaches_lower_bound(
    spark, corpus, plain_ids
):
    expected = []
    for doc_id, text in read_texts(corpus):
        token_ids = np.array(plain_ids(text), "<u4")
        chunks = [
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc_id, n, n * 4096, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    packed_df = queries.packed_sequences(spark, corpus)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert count_gapless_sequences(packed_df, 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )


def test_grouped_packing_stays_within_two_sequences_of_lower_bound(spark):
    rng = Random(1)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.5, 1))) for _ in range(6000)]
    chunks_df = make_df(
        spark,
        "length int, _number int, offset string",
        [(length, 7, "old") for length in lengths],
    )
    packed_df = pack(chunks_df, 512, group_size=500)
    assert_rows_equal(
        packed_df.select("length", "_number"), [(length, 7) for length in lengths]
    )
    assert count_gapless_sequences(packed_df, 512) <= math.ceil(sum(lengths) / 512) + 2


def test_sequences_preserve_token_ids_of_edge_case_rows(spark, encoder, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
        (5, "b c " * 30_000),
    ]
    expected = [
        (doc_id, tuple(token_ids[start : start + 16]))
        for doc_id, token_ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(token_ids), 16)
    ]
    actual = []
    for _, token_ids, doc_ids, offsets in collect_rows(
        assemble_sequences(
            pack(tokenize_and_split(documents(spark, rows), encoder, 16), 16)
        )
    ):
        chunks = np.split(np.frombuffer(token_ids, "<u4"), offsets[1:])
        assert offsets == list(accumulate(map(len, chunks[:-1]), initial=0))
        actual += [
            (doc_id, tuple(chunk.tolist()))
            for doc_id, chunk in zip(doc_ids, chunks, strict=True)
        ]
    assert_rows_equal(actual, expected)
