import math

import numpy as np
import pytest

from tests.build import make_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tillstream.llm import queries
from tillstream.llm.norm_buckets import NO_SCORE, TopKSearch, Vectors
from tillstream.llm.vector_search import quantize, top_k

SCHEMA = "vec_id bigint, vector array<bigint>, norm string, shard string"


def brute_force_top_k(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    expected = []
    for query_id in map(int, query_ids):
        scores = vectors @ vectors[query_id]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return expected


def check_search_and_measure_pruning(
    vectors: np.ndarray, k: int = 5
) -> dict[str, float]:
    """Check a search against brute force and return the fraction of pairs verified per pruning strategy."""
    ids = np.arange(len(vectors))
    query_ids = ids[::40]
    search = TopKSearch(
        Vectors(query_ids, vectors[query_ids]),
        k,
        *np.full((2, len(query_ids)), NO_SCORE),
    )
    hits = search.run(Vectors(ids, vectors))
    actual = zip(
        query_ids[hits.queries].tolist(),
        hits.ids.tolist(),
        hits.scores.tolist(),
        strict=True,
    )
    assert list(actual) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, k)
    ]
    return {
        strategy: count / len(query_ids) / len(vectors)
        for strategy, count in search.verified.items()
    }


def random_unit_vectors(count: int, dim: int) -> np.ndarray:
    vectors = np.random.default_rng(dim).normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_prunes_by_norm_when_norms_vary_widely():
    norms = np.random.default_rng(0).lognormal(5, 1.5, (8000, 1))
    assert (
        sum(
            check_search_and_measure_pruning(
                (random_unit_vectors(8000, 32) * norms).astype(int)
            ).values()
        )
        < 0.1
    )


def test_prunes_by_coordinate_for_close_neighbours_with_equal_norms():
    verified_fractions = check_search_and_measure_pruning(
        (random_unit_vectors(8000, 3) * 10_000).astype(int)
    )
    assert (
        verified_fractions["coordinate"] > 0 and sum(verified_fractions.values()) < 0.3
    )


@pytest.mark.parametrize("spread", [1, 2, 10**8])
def test_handles_ties_zeros_negative_scores_and_large_dot_products(spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (2000, 4))
    check_search_and_measure_pruning(vectors, k=7)
    check_search_and_measure_pruning(vectors[:90], k=80)
    check_search_and_measure_pruning(
        np.vstack([vectors, np.tile(vectors[:1], (1000, 1))])
    )


def test_nearest_vectors_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.nearest_vectors(spark, corpus), queries.NEAREST_VECTORS_SQL, corpus
    )


def test_top_k_handles_duplicate_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (random_unit_vectors(900, 6) * rng.lognormal(3, 0.7, (900, 1))).astype(
        int
    )
    vectors[::3], vectors[7] = vectors[0] * 3, 0
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result_df = top_k(
        vectors_df.filter("vec_id % 7 = 0"),
        vectors_df,
        12,
        shard_rows=100,
        block_rows=40,
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 900, 7), 12))


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (1, [2, 1]),
        (2, [-3]),
        (2, [-3]),
        (3, []),
        (4, None),
        (5, [1, None]),
        (None, [9, 9]),
        (6, [2**62, 5, 5]),
    ]
    vectors_df = make_df(spark, SCHEMA, rows)
    result_df = top_k(
        vectors_df.filter("vec_id IN (1, 4)"), vectors_df, 5, shard_rows=2
    )
    assert_rows_equal(result_df, [(1, 1, 6, 2**63 - 1), (1, 2, 3, 0), (1, 3, 2, -6)])


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(
    spark, either_ansi_mode
):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
    ]
    result_df = make_df(spark, "embedding array<float>", rows).select(
        quantize("embedding", 64)
    )
    assert_rows_equal(result_df, [([32, -1, 0],)] + [(None,)] * 4)
