"""Streaming dashboard metrics. Each job incrementally updates a table and includes all late rows by default."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import shop_date
from tillstream.functions.columns import all_not_null
from tillstream.functions.payloads import payload_field
from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import CATEGORY_COLUMNS
from tillstream.operators.customers import get_home_regions
from tillstream.operators.messages import parse_events
from tillstream.operators.revenue import category_revenue
from tillstream.operators.scoring import Predictor
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.sources.workspace import cached, materialize
from tillstream.streaming.lateness import MaxLateness, apply_watermark
from tillstream.streaming.scoring import build_scored_stream
from tillstream.streaming.sinks import Sink

_COUNT_KEYS = ("window_start",)
_TRENDING_KEYS = ("window_start", "position")
_REGION_KEYS = ("event_date", "home_region")


def _prediction_counts() -> list[Column]:
    return [
        F.count("*").alias("messages"),
        F.count_if(F.col("prediction") == 1).alias("positives"),
    ]


def start_prediction_counts(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    model: Predictor,
    window: str = "10 minutes",
    max_lateness: MaxLateness = None,
) -> StreamingQuery:
    """Count messages and positive predictions per event-time window."""
    events = apply_watermark(build_scored_stream(spark, topic, model), max_lateness)
    counts = events.groupBy(F.window("event_time", window)).agg(*_prediction_counts())
    rate = (F.col("positives") / F.col("messages")).alias("positive_rate")
    metrics = counts.select(
        F.col("window.start").alias("window_start"), "messages", "positives", rate
    )
    return sink.maintain(metrics, _COUNT_KEYS)


def read_prediction_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`start_prediction_counts`."""
    return KeyedTable(spark, output, _COUNT_KEYS).read()


def start_trending_products(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    top_n: int = 10,
    window: str = "1 hour",
    slide: str = "15 minutes",
    max_lateness: MaxLateness = None,
) -> StreamingQuery:
    """Maintain the ``top_n`` most viewed products per sliding window.

    Counts only increase, so a window's new top N must come from its stored top N or the products
    updated in the micro-batch. Only those candidates are ranked.
    """
    views = parse_events(topic.stream(spark)).filter(
        (payload_field("event_name") == "view_item")
        & (payload_field("product_id") != "")
    )
    counts = (
        apply_watermark(views, max_lateness)
        .groupBy(
            F.window("event_time", window, slide),
            payload_field("product_id").alias("product_id"),
        )
        .agg(F.count("*").alias("views"))
        .select(F.col("window.start").alias("window_start"), "product_id", "views")
    )

    def get_top_products(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("window_start").orderBy(F.desc("views"), "product_id")
        )
        ranked = df.select(
            "window_start", rank.alias("position"), "product_id", "views"
        )
        return ranked.filter(F.col("position") <= top_n)

    def upsert_top_products(table: KeyedTable, batch: DataFrame, version: int) -> None:
        if version == 1:
            table.upsert(get_top_products(batch), version)
            return
        with cached(get_top_products(batch)) as batch_top_products:
            candidates = batch_top_products.unionByName(
                table.read(batch_top_products.select("window_start"))
            )
            latest_counts = candidates.groupBy("window_start", "product_id").agg(
                F.max("views").alias("views")
            )
            table.upsert(get_top_products(latest_counts), version)

    return sink.maintain(counts, _TRENDING_KEYS, upsert_top_products)


def read_trending_products(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`start_trending_products`."""
    return KeyedTable(spark, output, _TRENDING_KEYS).read()


def start_region_predictions(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    model: Predictor,
    customers: DataFrame,
) -> StreamingQuery:
    """Count messages and positives per shop date and home region, using a customer snapshot taken at startup.

    Each micro-batch is aggregated per customer before the join, reducing the guest account to one row per day.
    """
    regions = materialize(
        get_home_regions(customers).withColumn(
            "customer_id", F.col("customer_id").cast("string")
        )
    )
    events = build_scored_stream(spark, topic, model).select(
        shop_date("event_time").alias("event_date"),
        payload_field("customer_id").alias("customer_id"),
        "prediction",
    )

    def aggregate_by_region(batch: DataFrame) -> DataFrame:
        return (
            batch.filter(all_not_null("event_date"))
            .groupBy("event_date", "customer_id")
            .agg(*_prediction_counts())
            .join(regions, "customer_id", "left")
            .groupBy(*_REGION_KEYS)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("positives").alias("positives"),
            )
        )

    return sink.accumulate(events, _REGION_KEYS, aggregate_by_region)


def read_region_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`start_region_predictions`."""
    return KeyedTable(spark, output, _REGION_KEYS).read()


def start_category_revenue(
    transactions: DataFrame, sink: Sink, catalog: DataFrame
) -> StreamingQuery:
    """Maintain revenue per category pair from a transaction stream, using a catalog snapshot taken at startup."""
    catalog = materialize(catalog)
    baskets = transactions.select("product_metadata")
    return sink.accumulate(
        baskets,
        CATEGORY_COLUMNS,
        lambda batch: category_revenue(build_line_items(batch), catalog),
    )


def read_category_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`start_category_revenue`."""
    return KeyedTable(spark, output, CATEGORY_COLUMNS).read()
