"""Approximate reports computed in a single pass over the data, with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sketches
from tillstream.plans.inputs import load_items_and_category_lookup
from tillstream.sources.shop import Shop
from tillstream.sources.workspace import create_scratch_folder


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sessions and customers per day, per week and overall from stored daily sketches."""
    daily_sketches = sketches.store_visitor_sketches(
        Shop(spark, data_dir).clicks, create_scratch_folder(spark, "visitors")
    )
    return sketches.estimate_distinct_visitors(daily_sketches)


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of basket value for each month."""
    return sketches.estimate_basket_quantiles(Shop(spark, data_dir).transactions)


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with an estimated share of at least 0.5% of all views."""
    return sketches.find_frequently_viewed_products(Shop(spark, data_dir).clicks)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of departments."""
    return sketches.estimate_department_overlap(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )
