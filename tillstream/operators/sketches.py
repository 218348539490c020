"""Approximate aggregations using bounded-size sketches, which tasks build and merge instead of shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date, shop_month
from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.money import to_cents
from tillstream.operators.baskets import with_basket_value
from tillstream.operators.joins import join_skewed
from tillstream.operators.sessions import filter_by_event_name
from tillstream.sources.workspace import materialize

# Sketches of 2**14 entries have a standard error of 0.8%.
_LOG2_SKETCH_SIZE = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_MAX_ITEMS_TRACKED = 10_000
# Maximum overcount of a frequent-items sketch of that size, as a fraction of all rows.
_COUNT_ERROR = 3.5 / _MAX_ITEMS_TRACKED
_MERGE_GROUPS = 256

_VISITOR_ID_COLUMNS = {"sessions": "session_id", "customers": "customer_id"}


def build_daily_visitor_sketches(clicks: DataFrame) -> DataFrame:
    """Compute ``click_count`` and HyperLogLog sketches of sessions and customers for each shop-local ``day``."""
    sketches = (
        F.hll_sketch_agg(column, _LOG2_SKETCH_SIZE).alias(name)
        for name, column in _VISITOR_ID_COLUMNS.items()
    )
    clicks_by_day = clicks.filter(all_not_null("ts")).groupBy(
        shop_date("ts").alias("day")
    )
    return clicks_by_day.agg(F.count("*").alias("click_count"), *sketches)


def store_visitor_sketches(clicks: DataFrame, path: str) -> DataFrame:
    """Append daily sketches to a Parquet table and return the full table. Pass only clicks not already stored."""
    sketches = build_daily_visitor_sketches(clicks)
    sketches.write.mode("append").parquet(path)
    return clicks.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_distinct_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into click counts and distinct visitor estimates per day, per week and overall.

    A day may have several rows, so late-arriving clicks can be sketched separately and appended.
    """
    aggregates = [
        sum_or_zero("click_count").alias("click_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _VISITOR_ID_COLUMNS
        ),
    ]
    daily = daily_sketches.groupBy(
        F.lit("day").alias("grain"), F.col("day").alias("period_start")
    ).agg(*aggregates)
    weekly = daily_sketches.groupBy(F.lit("week"), F.trunc("day", "week")).agg(
        *aggregates
    )
    overall = daily_sketches.agg(F.lit("all"), F.lit(None).cast("date"), *aggregates)
    return daily.union(weekly).union(overall)


def estimate_basket_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate basket value percentiles per month, along with the count of non-null basket values."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_basket_value(transactions.filter(all_not_null("created_at")))
        .select(
            shop_month("created_at").alias("sales_month"),
            to_cents("basket_value").alias("value"),
        )
        .groupBy("sales_month")
        .agg(F.count("value").alias("baskets"), quantiles.alias("values"))
        .select(
            "sales_month",
            "baskets",
            F.posexplode("values").alias("index", "basket_value"),
        )
        .select(
            "sales_month",
            F.get(F.lit(list(percentiles)), "index").alias("percentile"),
            "baskets",
            "basket_value",
        )
    )


def find_frequently_viewed_products(
    clicks: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products with at least ``min_share`` of all views, using a single-pass frequent-items sketch.

    The sketch never undercounts, so no heavy hitter is missed. It overcounts by at most 0.035% of
    all views. Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError("min_share is too small to tell from the sketch's error.")
    max_items_tracked = F.lit(_MAX_ITEMS_TRACKED)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_products = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        filter_by_event_name(clicks, "view_item")
        .filter(all_not_null("product_id"))
        .groupBy(
            "event_name", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("product_id"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("views"),
        )
        # Without a grouping key, a task that has no sketch to merge would fail.
        .groupBy("event_name")
        .agg(merged_sketch.alias("sketch"), F.sum("views").alias("total_views"))
        .select(F.inline(top_products).alias("product_id", "views"), "total_views")
        .filter(F.col("views") / F.col("total_views") >= min_share)
    )


def estimate_department_overlap(
    items: DataFrame, category_lookup: DataFrame
) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of departments.

    Each department's buyers are aggregated into one theta sketch, so only the sketches are joined.
    """
    departments = category_lookup.filter(all_not_null("cat_level1")).select(
        "product_id", F.col("cat_level1").alias("department")
    )
    purchases = items.filter(all_not_null("customer_id")).select(
        "customer_id", "product_id"
    )
    sketches = materialize(
        join_skewed(purchases, departments, "product_id", "inner")
        .groupBy("department")
        .agg(F.theta_sketch_agg("customer_id", _LOG2_SKETCH_SIZE).alias("buyers"))
    )
    department_names = sketches.agg(F.collect_list("department")).scalar()
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", _LOG2_SKETCH_SIZE)
    )
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b")),
        union_size,
    )
    return (
        sketches.toDF("department_a", "buyers_a")
        .withColumn("department_b", F.explode(department_names))
        .filter(F.col("department_a") < F.col("department_b"))
        .join(sketches.toDF("department_b", "buyers_b"), "department_b")
        .select(
            "department_a",
            "department_b",
            union_size.alias("either_buyers"),
            overlap_size.alias("shared_buyers"),
        )
    )
