from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    assert_extra_columns_preserved,
    documents,
    replace_words,
    random_words,
)
from tillstream.llm import near_duplicates as operator
from tillstream.llm import queries
from tillstream.llm.components import connected_components
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import drop_near_duplicates, near_duplicates

MINHASH = MinHash(shingle_words=3, percent=85)


def reference_components(nodes, edges) -> dict:
    adjacency, roots = defaultdict(list), {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += adjacency[node]
    return roots


def brute_force_near_duplicates(texts: list[list[str]]) -> list[tuple]:
    shingles = [set(zip(words, words[1:], words[2:], strict=False)) for words in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    roots = reference_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


@pytest.fixture
def seats(monkeypatch):
    """Record the number of texts per tile in each comparison round."""
    tile_sizes_by_round = []
    original_compare = operator._compare

    def compare_spy(assignments_df, *args, **kwargs):
        tile_sizes_by_round.append(
            [
                row["count"]
                for row in assignments_df.groupBy("anchor", "tile").count().collect()
            ]
        )
        return original_compare(assignments_df, *args, **kwargs)

    monkeypatch.setattr(operator, "_compare", compare_spy)
    return tile_sizes_by_round


def test_corpus_clusters_match_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        corpus,
    )


def test_chains_and_clusters_near_threshold_match_brute_force_across_blocks(spark):
    rng = Random(1)
    chain = [random_words(rng, 100)]
    template = random_words(rng, 120)
    passage = random_words(rng, 90)
    for _ in range(40):
        chain.append(replace_words(rng, chain[-1], rng.sample(range(100), 2)))
    variants = [
        replace_words(rng, template, rng.sample(range(0, 120, 5), rng.randint(2, 4)))
        for _ in range(150)
    ]
    shared_prefix_texts = [
        passage + random_words(rng, rng.randint(5, 60)) for _ in range(80)
    ]
    texts = chain + variants + shared_prefix_texts
    rng.shuffle(texts)

    expected = brute_force_near_duplicates(texts)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < len(texts) - 60
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert_rows_equal(near_duplicates(docs, MINHASH, block_bytes=60_000), expected)


def test_comparisons_scale_linearly_for_large_cluster_and_shared_prefix(spark, seats):
    rng = Random(2)
    source = random_words(rng, 120)
    passage = random_words(rng, 40)
    variants = [
        replace_words(rng, source, rng.sample(range(120), 2)) for _ in range(1500)
    ]
    texts = (
        variants
        + [source] * 1500
        + [passage + random_words(rng, 80) for _ in range(1500)]
    )
    result_df = near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), MINHASH, block_bytes=400_000
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        [(n, n if n >= 3000 else 0) for n in range(4500)],
    )
    assert sum(map(sum, seats)) < 1600 and max(seats[0]) < 150


def test_comparisons_scale_linearly_for_variants_below_threshold_and_pairs_with_shared_prefix(
    spark, seats
):
    rng = Random(8)
    template = random_words(rng, 122)
    passage = random_words(rng, 150)
    variants = [replace_words(rng, template, (20, 40, 60, 80)) for _ in range(1000)]
    shared_prefix_texts = [passage + random_words(rng, 50) for _ in range(300)]
    texts = (
        variants
        + shared_prefix_texts
        + [replace_words(rng, words, [170]) for words in shared_prefix_texts]
    )
    result_df = near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))),
        MINHASH,
        block_bytes=3_000_000,
    )
    assert_rows_equal(
        result_df.select("doc_id", "component_id"),
        [(n, n if n < 1300 else n - 300) for n in range(1600)],
    )
    assert sum(seats[0]) < 1650 and sum(seats[1]) < 1600


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_words(Random(3), 102)
    long_text = random_words(Random(4), 200_000)
    other_words = random_words(Random(5), 102)
    cases = [
        ((1, None), (1, 0, 1, True)),
        ((2, ""), (2, 0, 2, True)),
        ((3, " \t\n"), (3, 0, 3, True)),
        ((4, "Tea time"), (4, 1, 4, True)),
        ((5, "\x0btEA\r\n TIME "), (5, 1, 4, False)),
        ((5, "\x0btEA\r\n TIME "), (5, 1, 4, False)),
        ((None, "tea time"), (None, 1, None, True)),
        ((6, "É"), (6, 1, 6, True)),
        ((7, "é"), (7, 1, 7, True)),
        ((8, "tea\xa0time"), (8, 1, 8, True)),
        ((9, " ".join(words)), (9, 100, -9, False)),
        ((-9, " ".join(words[:87])), (-9, 85, -9, True)),
        ((10, " ".join(other_words)), (10, 100, 10, True)),
        ((11, " ".join(other_words[:86])), (11, 84, 11, True)),
        ((12, " ".join(long_text)), (12, 199_998, 12, True)),
        ((13, " ".join(long_text[5000:])), (13, 194_998, 12, False)),
    ]
    result_df = near_duplicates(documents(spark, [row for row, _ in cases]), MINHASH)
    assert_rows_equal(result_df, [expected for _, expected in cases])


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark,
        [
            (2, "a b c"),
            (1, "A b c"),
            (1, "A b c"),
            (3, None),
            (4, None),
            (None, "a b c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (None,)])
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("hot_id", [None, 7])
def test_drop_near_duplicates_avoids_partition_skew_on_hot_key(
    spark, configure, hot_id
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rows = [(hot_id, f"text {index}") for index in range(400)] * 2 + [
        (1, "a b c"),
        (2, "A b c"),
    ]
    partition_ids_df = drop_near_duplicates(documents(spark, rows)).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 401 and max(partition_sizes) < 100


def test_minhash_and_band_collision_rates_match_jaccard_similarity():
    rng = Random(6)
    hash_matches = []
    band_matches = []
    for _ in range(400):
        words = random_words(rng, 102)
        sig_a, sig_b = (
            MINHASH.signature(MINHASH.shingles(" ".join(text).encode()))
            for text in (words, words[:87])
        )
        hash_matches.append((sig_a == sig_b).sum())
        band_matches.append((sig_a.view("<i8") == sig_b.view("<i8")).sum())
    assert (
        np.mean(hash_matches) == pytest.approx(192 * 0.85, rel=0.01)
        and min(hash_matches) >= MINHASH.min_shared_minima
    )
    assert (
        np.mean(band_matches) == pytest.approx(48 * 0.85**4, rel=0.03)
        and min(band_matches) >= MINHASH.min_shared_bands
    )
    assert np.var(hash_matches) == pytest.approx(192 * 0.85 * 0.15, rel=0.25)


def test_rejects_too_few_bands_for_threshold():
    with pytest.raises(ValueError, match="use more"):
        MinHash(percent=50)
    assert MinHash(percent=50, bands=256).min_shared_bands == 1


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(7)
    chain_nodes = rng.sample(range(40), 40)
    star_edges = [(999, leaf) for leaf in range(100, 400)]
    random_edges = [(rng.randrange(-60, 0), rng.randrange(-60, 0)) for _ in range(45)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        *random_edges,
        (5000, 5000),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (None, 1)])
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
