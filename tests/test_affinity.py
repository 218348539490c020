from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import assert_rows_equal
from tillstream.operators import overlaps
from tillstream.operators.affinity import (
    find_co_purchased_pairs,
    mine_frequent_itemsets,
    find_similar_products,
)


def random_memberships():
    """Generate (product, group) rows for clusters of similar products, plus three groups containing most products."""
    rng = Random(3)
    return [
        (product, group)
        for product in range(90)
        for group in (*range(product // 6 * 7, product // 6 * 7 + 12), -1, -2, -3)
        if rng.random() < 0.35 + product % 6 / 9
    ]


def group_set_pairs(memberships):
    groups_by_product = defaultdict(set)
    for product, group in memberships:
        groups_by_product[product].add(group)
    return [
        (a, b, groups_by_product[a], groups_by_product[b])
        for a, b in combinations(sorted(groups_by_product), 2)
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_products_finds_all_pairs_across_tiles(spark, monkeypatch, threshold):
    monkeypatch.setattr(overlaps, "_TILE_SIZE", 4)
    rows = random_memberships()
    expected = [
        (a, b, len(x & y) / len(x | y))
        for a, b, x, y in group_set_pairs(rows)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= threshold
    ]
    items_df = make_df(
        spark,
        "product_id int, customer_id bigint",
        [*rows, *rows[:40], (None, 1), (1, None)],
    )
    assert_rows_equal(find_similar_products(items_df, threshold), expected)


@pytest.mark.parametrize("min_baskets", [1, 3, 8])
def test_co_purchased_pairs_count_all_baskets_across_tiles(
    spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(overlaps, "_TILE_SIZE", 4)
    rows = random_memberships()
    expected = [
        (a, b, len(x & y))
        for a, b, x, y in group_set_pairs(rows)
        if len(x & y) >= min_baskets
    ]
    pairs_df = find_co_purchased_pairs(
        make_df(spark, "product_id int, transaction_id bigint", rows), min_baskets
    )
    assert_rows_equal(pairs_df.select("product_a", "product_b", "baskets"), expected)


@pytest.mark.parametrize("broadcast_up_to", ["10m", -1])
def test_co_purchased_pairs_handle_mixed_basket_sizes_nulls_and_duplicates(
    spark, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    rng = Random(5)
    basket_sizes = [1, 2, 3, 5] * 30 + [15, 16, 16, 17, 17, 18, 33]
    rows = [
        (product, basket)
        for basket, size in enumerate(basket_sizes)
        for product in rng.sample(range(45), size)
    ]
    expected = [
        (
            a,
            b,
            len(x & y),
            len(x & y) / len(x),
            len(x & y) / len(y),
            len(x & y) * len(basket_sizes) / (len(x) * len(y)),
        )
        for a, b, x, y in group_set_pairs(rows)
        if len(x & y) >= 3
    ]
    items_df = make_df(
        spark,
        "product_id int, transaction_id bigint",
        [*rows, *rows[::3], (None, 0), (None, -1), (1, None)],
    )
    assert_rows_equal(find_co_purchased_pairs(items_df), expected)


@pytest.mark.parametrize("rows", [[], [(None, 1), (1, None)]])
def test_co_purchased_pairs_are_empty_without_valid_baskets(spark, rows):
    assert_rows_equal(
        find_co_purchased_pairs(
            make_df(spark, "product_id int, transaction_id bigint", rows)
        ),
        [],
    )


def test_pair_generation_does_not_coalesce_partitions_for_small_input(spark):
    prefixes_df = spark.range(4000).selectExpr(
        "id % 100 AS group", "id AS item", "3 AS size", "0 AS cut", "0 AS aside"
    )
    partition_ids_df = (
        overlaps._generate_tiled_pairs(prefixes_df)
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_huge_baskets_are_counted_without_pair_explosion(spark):
    """Generating all pairs for these two baskets would produce forty billion rows."""
    product_id = F.col("id").cast("int").alias("product_id")
    transaction_id = F.explode(
        F.array(F.lit(-1), F.lit(-2), F.floor(F.col("id") / 2))
    ).alias("transaction_id")
    pairs_df = find_co_purchased_pairs(
        spark.range(200_000).select(product_id, transaction_id)
    )
    assert_rows_equal(
        pairs_df.groupBy(F.col("product_b") - F.col("product_a"), "baskets").count(),
        [(1, 3, 100_000)],
    )


def test_itemsets_at_minimum_support_are_frequent(spark):
    rows = [
        (basket, product)
        for basket in range(7)
        for product in (10, 9, -1)[: 3 if basket < 5 else 1]
    ]
    items_df = make_df(
        spark,
        "transaction_id bigint, product_id int",
        [*rows, *((7, p) for p in range(20, 400)), (8, None)],
    )
    itemsets = ["9", "-1", "9,10", "-1,10", "-1,9", "-1,9,10"]
    expected = [
        ("10", 1, 7, 7 / 8),
        *((itemset, itemset.count(",") + 1, 5, 5 / 8) for itemset in itemsets),
    ]
    assert_rows_equal(mine_frequent_itemsets(items_df), expected)
    assert_rows_equal(mine_frequent_itemsets(items_df, min_baskets=9), [])
