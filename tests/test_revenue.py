"""Test the revenue reports against hand-calculated results."""

import pytest

from tests.build import basket, make_df
from tests.compare import assert_rows_equal, collect_rows
from tillstream.operators import revenue
from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import build_category_lookup

PRODUCTS = [("1", "a"), ("002", "b"), ("3", "zz"), ("x", "a")]
CATEGORIES = [("a", "Apparel", "Tops"), ("b", "Home", "Kitchen")]


def make_line_items(spark, *baskets):
    return build_line_items(
        make_df(spark, "product_metadata string", [(text,) for text in baskets])
    )


def make_product_categories(spark, products=PRODUCTS, categories=CATEGORIES):
    return build_category_lookup(
        make_df(spark, "shop_products", products),
        make_df(spark, "shop_categories", categories),
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_top_categories_breaks_ties_by_name_and_includes_unmatched_items(spark):
    items = make_line_items(
        spark,
        basket((1, 2, 10), (2, 1, 5)),
        basket((2, 3, 5), (3, 1, 7), (9, 1, 4), (1, "2", 3)),
        None,
    )
    ranking = [("Apparel", "Tops", 20.0), ("Home", "Kitchen", 20.0), (None, None, 11.0)]
    assert (
        collect_rows(revenue.top_categories(items, make_product_categories(spark)))
        == ranking
    )
    assert (
        collect_rows(
            revenue.top_categories(items, make_product_categories(spark), top_n=1)
        )
        == ranking[:1]
    )


def test_line_items_preserve_transaction_columns(spark):
    transactions = make_df(
        spark,
        "note string, product_metadata string",
        [("gift", basket((1, 2, 3), (4, 5, 6)))],
    )
    assert_rows_equal(
        build_line_items(transactions).select("note", "product_id", "revenue"),
        [("gift", 1, 6.0), ("gift", 4, 30.0)],
    )


def test_duplicate_dimension_keys_cause_join_fan_out(spark):
    category_lookup = make_product_categories(
        spark, [("1", "a"), ("01", "a")], CATEGORIES[:1] * 3
    )
    assert_rows_equal(
        revenue.category_revenue(
            make_line_items(spark, basket((1, 1, 10))), category_lookup
        ),
        [("Apparel", "Tops", 6, 60.0)],
    )


def test_exact_totals_have_no_floating_point_error(spark):
    items = make_line_items(spark, *[basket((1, 1, 0.1))] * 1000).repartition(7)
    assert collect_rows(
        revenue.top_categories(items, make_product_categories(spark), exact=True)
    ) == [("Apparel", "Tops", 100.0)]


def test_product_starting_at_abc_boundary_gets_lower_class(spark):
    items = make_line_items(
        spark, basket((1, 1, 0.8), (2, 1, 0.15), (3, 1, 0.05), (4, -1, 9), (5, 1, 0))
    )
    expected = [(1, 0.8, 1, 0.8, "A"), (2, 0.15, 2, 0.95, "B"), (3, 0.05, 3, 1.0, "C")]
    assert_rows_equal(revenue.classify_products_by_revenue(items), expected)


def test_rollup_returns_grand_total_row_without_sales(spark):
    rollup = revenue.compute_revenue_rollup(
        make_line_items(spark, "[]"), make_product_categories(spark)
    )
    assert_rows_equal(rollup, [(0, None, None, 0, None, None, None)])
