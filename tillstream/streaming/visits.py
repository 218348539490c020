"""Sessionize each customer's clickstream into visits.

Spark's session windows drop rows behind the watermark and merge all rows for a key in one task,
which would cause severe skew for the guest account. This job instead counts clicks per customer and slot,
a tumbling window as long as the inactivity gap. A slot cannot span two visits, so each visit is a sequence
of slots, and a late click only has to update its own slot to merge two visits.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.payloads import payload_field
from tillstream.operators.messages import parse_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.lateness import MaxLateness, apply_watermark
from tillstream.streaming.sinks import Sink

# An inactivity gap longer than this ends a visit.
VISIT_GAP_S = 1800

_VISIT_KEYS = ("customer_id", "slot")


def start_visits(
    spark: SparkSession, topic: Topic, sink: Sink, max_lateness: MaxLateness = None
) -> StreamingQuery:
    """Maintain per-slot aggregates for :func:`read_visits` from messages with a customer ID and an event time."""
    clicks = parse_events(topic.stream(spark)).filter(
        payload_field("customer_id") != ""
    )
    slot_aggregates = (
        apply_watermark(clicks, max_lateness)
        .groupBy(
            payload_field("customer_id").alias("customer_id"),
            F.window("event_time", f"{VISIT_GAP_S} seconds"),
        )
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("messages"),
            F.count_if(payload_field("event_name") == "add_to_cart").alias("cart_adds"),
        )
        .withColumn("slot", F.col("window.start"))
        .drop("window")
    )
    return sink.maintain(slot_aggregates, _VISIT_KEYS)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """Return all visits so far, including open ones. Each customer has at most 48 slots per day, which bounds skew."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap_s = F.unix_seconds("first_event") - F.unix_seconds(
        F.lag("last_event").over(customer_window)
    )
    return (
        KeyedTable(spark, output, _VISIT_KEYS)
        .read()
        .withColumn("starts_visit", gap_s > VISIT_GAP_S)
        .withColumn("visit", F.count_if("starts_visit").over(customer_window))
        .groupBy("customer_id", "visit")
        .agg(
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            F.sum("messages").alias("messages"),
            F.sum("cart_adds").alias("cart_adds"),
        )
        .drop("visit")
    )
