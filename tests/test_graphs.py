from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows, run_duckdb_query
from tillstream.operators.graphs import connected_components, page_rank
from tillstream.plans.affinity import product_view_rank


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = Random(0).sample(range(-(2**61), 2**61), 1000)
    chain = nodes[:400]
    star = nodes[400:900]
    cycle = nodes[900:998]
    pair = nodes[998:]
    edges = [
        *pairwise(chain),
        *((star[7], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
        tuple(pair),
        (5, 5),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, cycle, pair)
        for node in component
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a bigint, b bigint", edges + edges[:50])),
        expected,
    )


def test_connected_components_ignore_self_loops_and_null_endpoints(spark):
    assert_rows_equal(
        connected_components(make_df(spark, "a bigint, b bigint", [(1, 1), (2, None)])),
        [],
    )


def reference_page_rank(nodes, edges):
    node_index = {node: position for position, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[source], node_index[target]] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1), ("b", "a", 1), ("c", "a", 3), ("c", "d", 1)],
        [("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("d", "e", 1)],
        [],
    ],
    ids=["a trap, a dead end and a loner", "a hub", "no edges"],
)
def test_page_rank(spark, edges):
    nodes_df = make_df(spark, "node string", [(node,) for node in "abcde"])
    scores = dict(
        collect_rows(
            page_rank(
                nodes_df,
                make_df(spark, "source string, target string, weight bigint", edges),
            )
        )
    )
    assert scores == pytest.approx(reference_page_rank("abcde", edges), rel=1e-3)


def test_product_view_rank_matches_reference_page_rank(spark, medium_shop):
    transitions = run_duckdb_query(
        """SELECT product_id, lead(product_id) OVER (PARTITION BY session_id ORDER BY ts, row_no) FROM click_stream
           WHERE event_name = 'view_item' AND session_id IS NOT NULL AND ts IS NOT NULL AND product_id IS NOT NULL""",
        medium_shop,
    )
    edges = [
        (source, target, 1)
        for source, target in transitions
        if target not in (None, source)
    ]
    scores = dict(collect_rows(product_view_rank(spark, medium_shop)))
    assert scores == pytest.approx(
        reference_page_rank(sorted({source for source, _ in transitions}), edges),
        rel=1e-3,
    )
    assert sum(scores.values()) == pytest.approx(1)
