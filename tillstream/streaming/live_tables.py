"""Registry of live tables by name, wiring each to the shop tables it depends on."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.models.nowcast import NowcastModel
from tillstream.models.segments import Segmentation
from tillstream.operators.catalog import build_category_lookup
from tillstream.operators.customers import compute_rfm_features
from tillstream.operators.scoring import ThresholdModel
from tillstream.sources.shop import Shop
from tillstream.sources.topics import Topic
from tillstream.streaming import (
    carts,
    dashboards,
    nowcast,
    payments,
    purchases,
    segments,
    visits,
)
from tillstream.streaming.lateness import MaxLateness
from tillstream.streaming.sinks import Sink

READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "carts": carts.read_carts,
    "category-revenue": dashboards.read_category_revenue,
    "checkouts": payments.read_checkout_matches,
    "nowcast": nowcast.read_nowcast,
    "prediction-counts": dashboards.read_prediction_counts,
    "purchases": purchases.read_purchase_probabilities,
    "regions": dashboards.read_region_predictions,
    "segments": segments.read_members,
    "trending": dashboards.read_trending_products,
    "visits": visits.read_visits,
}

_TABLES_REQUIRING_MODEL = (
    "nowcast",
    "prediction-counts",
    "purchases",
    "regions",
    "segments",
)
_TIME_KEYED_TABLES = ("checkouts", "nowcast", "prediction-counts", "trending", "visits")


def start_live_table(
    name: str,
    shop: Shop,
    topic: Topic,
    sink: Sink,
    model_path: str | None = None,
    max_lateness: MaxLateness = None,
) -> StreamingQuery:
    """Start the streaming query for a table in ``READERS``. ``model_path`` is required if the table uses a model."""
    if name in _TABLES_REQUIRING_MODEL and not model_path:
        raise ValueError(f"The live table {name!r} needs a model.")
    if max_lateness and name not in _TIME_KEYED_TABLES:
        raise ValueError(f"The live table {name!r} takes no limit on lateness.")
    spark = shop.spark
    match name:
        case "carts":
            return carts.start_carts(spark, topic, sink)
        case "category-revenue":
            category_lookup = build_category_lookup(shop.products, shop.categories)
            return dashboards.start_category_revenue(
                shop.stream("shop_transactions"), sink, category_lookup
            )
        case "checkouts":
            transactions = shop.stream("shop_transactions")
            return payments.start_checkout_matches(
                spark, topic, sink, transactions, max_lateness=max_lateness
            )
        case "nowcast":
            return nowcast.start_nowcast(
                spark, topic, sink, NowcastModel.load(spark, model_path), max_lateness
            )
        case "prediction-counts":
            threshold_model = ThresholdModel.load(spark, model_path)
            return dashboards.start_prediction_counts(
                spark, topic, sink, threshold_model, max_lateness=max_lateness
            )
        case "purchases":
            return purchases.start_purchase_probabilities(
                spark, topic, sink, model_path
            )
        case "regions":
            threshold_model = ThresholdModel.load(spark, model_path)
            return dashboards.start_region_predictions(
                spark, topic, sink, threshold_model, shop.customers
            )
        case "segments":
            rfm_features = compute_rfm_features(shop.transactions)
            return segments.start_customer_segments(
                spark, topic, sink, rfm_features, Segmentation.load(spark, model_path)
            )
        case "trending":
            return dashboards.start_trending_products(
                spark, topic, sink, max_lateness=max_lateness
            )
        case "visits":
            return visits.start_visits(spark, topic, sink, max_lateness)
    raise ValueError(f"There is no live table {name!r}.")
