"""Input helpers shared across queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import build_category_lookup
from tillstream.sources.shop import Shop
from tillstream.streaming.sinks import run_until_drained


def load_items_and_category_lookup(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Return the shop's line items and its product-to-category lookup table."""
    return build_line_items(shop.transactions), build_category_lookup(
        shop.products, shop.categories
    )


def drain_topic(
    shop: Shop, start_query: Callable[..., StreamingQuery], *args: object
) -> str:
    """Run ``start_query(spark, topic, sink, *args)`` over the shop's entire topic and return the output directory."""
    return run_until_drained(
        shop.spark, lambda sink: start_query(shop.spark, shop.topic, sink, *args)
    )
