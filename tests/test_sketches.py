"""Test that sketch estimates match exact counts within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, run_duckdb_query
from tillstream.operators import sketches
from tillstream.plans import estimates
from tillstream.plans.sql import SALES_CTE, to_shop_time
from tillstream.sources.shop import Shop


@pytest.fixture(params=["large_shop", "awkward_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def test_distinct_visitors(spark, shop):
    reference_rows = run_duckdb_query(
        f"""SELECT unnest(['day', 'week', 'all']), unnest([day, date_trunc('week', day)::DATE, NULL]),
                   session_id, customer_id
            FROM (SELECT *, {to_shop_time("ts")}::DATE AS day FROM click_stream WHERE ts IS NOT NULL)""",
        shop,
    )
    ids_by_period = defaultdict(list)
    for grain, start, *ids in reference_rows:
        ids_by_period[grain, start].append(ids)

    result = collect_rows(estimates.approx_distinct_visitors(spark, shop))
    assert len(result) == len(ids_by_period)
    for grain, start, clicks, *estimated_counts in result:
        assert clicks == len(ids_by_period[grain, start])
        exact_counts = [
            len(set(ids) - {None})
            for ids in zip(*ids_by_period[grain, start], strict=True)
        ]
        assert estimated_counts == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_late_clicks_can_be_appended_to_the_stored_sketches(
    spark, awkward_shop, tmp_path
):
    clicks = Shop(spark, awkward_shop).clicks
    sketches.store_visitor_sketches(clicks.filter("row_no < 0"), str(tmp_path))
    stored = sketches.store_visitor_sketches(
        clicks.filter("row_no >= 0"), str(tmp_path)
    )
    assert_rows_equal(
        sketches.estimate_distinct_visitors(stored),
        sketches.estimate_distinct_visitors(
            sketches.build_daily_visitor_sketches(clicks)
        ),
    )


def test_basket_quantiles(spark, shop):
    values_by_month = dict(
        run_duckdb_query(
            f"""WITH {SALES_CTE}
                SELECT date_trunc('month', {to_shop_time("created_at")})::DATE, list_sort(list(round(basket_value, 2)))
                FROM orders WHERE created_at IS NOT NULL AND basket_value IS NOT NULL GROUP BY ALL""",
            shop,
        )
    )
    result = collect_rows(estimates.approx_basket_quantiles(spark, shop))
    assert sorted(row[:2] for row in result) == [
        (month, p) for month in sorted(values_by_month) for p in (50, 90, 99)
    ]
    for month, percentile, count, value in result:
        min_rank = bisect_left(values_by_month[month], value) + 1
        max_rank = bisect_right(values_by_month[month], value)
        tolerance = 0.001 * count + 1
        assert count == len(values_by_month[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_products(spark, shop):
    views = dict(
        run_duckdb_query(
            "SELECT product_id, count(*) FROM click_stream WHERE event_name = 'view_item' GROUP BY ALL",
            shop,
        )
    )
    views.pop(None, None)
    total = sum(views.values())
    expected = [
        (product, count, total)
        for product, count in views.items()
        if count * 200 >= total
    ]
    assert_rows_equal(estimates.approx_hot_products(spark, shop), expected)


def test_hot_products_when_cardinality_exceeds_sketch_capacity(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    row_id = F.col("id")
    product = (
        F.when(row_id % 200 == 0, "hot")
        .when(row_id % 250 == 1, "warm")
        .otherwise(row_id.cast("string"))
    )
    clicks = spark.range(1_000_000).select(
        F.lit("view_item").alias("event_name"), product.alias("product_id")
    )
    [(name, views, total)] = collect_rows(
        sketches.find_frequently_viewed_products(clicks)
    )
    assert (name, total) == ("hot", 1_000_000) and 5000 <= views <= 5350
    assert_rows_equal(
        sketches.find_frequently_viewed_products(
            clicks.withColumn("event_name", F.col("product_id"))
        ),
        [],
    )


def test_department_overlap(spark, shop):
    buyers = run_duckdb_query(
        f"""WITH {SALES_CTE} SELECT cat_level1, list(DISTINCT customer_id) FROM joined
            WHERE cat_level1 IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        shop,
    )
    result = {
        (a, b): counts
        for a, b, *counts in collect_rows(
            estimates.approx_category_overlap(spark, shop)
        )
    }
    assert len(result) == len(buyers) * (len(buyers) - 1) // 2
    for (a, buyers_a), (b, buyers_b) in combinations(buyers, 2):
        union_size = len({*buyers_a} | {*buyers_b})
        intersection_size = len({*buyers_a} & {*buyers_b})
        assert result[a, b] == pytest.approx(
            [union_size, intersection_size], abs=0.03 * union_size
        )


def test_department_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_buyers(product_id, start, end):
        return spark.range(start, end).select(
            F.col("id").alias("customer_id"), F.lit(product_id).alias("product_id")
        )

    category_lookup = spark.range(2).select(
        F.col("id").alias("product_id"), F.col("id").cast("string").alias("cat_level1")
    )
    items = make_buyers(0, 0, 300_000).union(make_buyers(1, 200_000, 500_000))
    [(_, _, *counts)] = collect_rows(
        sketches.estimate_department_overlap(items, category_lookup)
    )
    assert counts == pytest.approx([500_000, 100_000], abs=15_000)
