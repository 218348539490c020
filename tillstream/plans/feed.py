"""Queries that replay the clickstream file into a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.payloads import payload_field
from tillstream.operators import feed
from tillstream.operators.feed import ReplaySchedule
from tillstream.operators.messages import CLICK_FIELDS, parse_events
from tillstream.operators.scoring import ACTIVITY_MODEL
from tillstream.plans.sql import build_events_cte
from tillstream.sources.shop import Shop
from tillstream.sources.topics import MessageLog
from tillstream.sources.workspace import create_scratch_folder
from tillstream.streaming.scoring import start_scoring
from tillstream.streaming.sinks import run_until_drained

# A fixed start time, in epoch seconds, keeps replays deterministic.
_REPLAY_START = 1_700_000_000

_NUMBERED_CLICKS_CTE = "numbered AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS i FROM click_stream)"
_CLICK_TEXT_COLUMNS = ", ".join(
    f"coalesce({name}::VARCHAR, '') AS {name}" for name in CLICK_FIELDS
)


def _publish_clicks(shop: Shop) -> MessageLog:
    topic = MessageLog(
        f"{create_scratch_folder(shop.spark, 'topic')}/log", "clickstream"
    )
    feed.publish_rows(shop.clicks, ["row_no"], topic, ReplaySchedule(_REPLAY_START))
    return topic


def replay_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign event times for a clickstream backfill in batches of 503 rows every five seconds."""
    scheduled_clicks = feed.with_replay_times(
        Shop(spark, data_dir).clicks,
        ["row_no"],
        ReplaySchedule(_REPLAY_START, batch_size=503),
    )
    return scheduled_clicks.select("row_no", "batch_no", "ts")


REPLAY_TIMESTAMPS_SQL = f"""
    WITH {_NUMBERED_CLICKS_CTE}
    SELECT row_no, i // 503 AS batch_no, 1700000000 + 5 * batch_no + (i % 503) // 100 AS ts FROM numbered
"""


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each click as a message body, using its original event time."""
    body = feed.encode_message_body(
        {name: F.col(name) for name in CLICK_FIELDS}, F.unix_seconds("ts")
    )
    return Shop(spark, data_dir).clicks.select(
        "row_no", body.cast("string").alias("value")
    )


MESSAGE_ENCODE_SQL = f"""
    SELECT row_no, to_json(struct_pack({", ".join(CLICK_FIELDS)}, ts))::VARCHAR AS value
    FROM (SELECT row_no, {_CLICK_TEXT_COLUMNS}, floor(epoch(ts))::BIGINT AS ts FROM click_stream)
"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clicks as timestamped JSON messages and read them back from the topic."""
    events = parse_events(_publish_clicks(Shop(spark, data_dir)).read(spark))
    return events.select(
        *(payload_field(name).alias(name) for name in CLICK_FIELDS),
        payload_field("ts").cast("long").alias("ts"),
    )


TOPIC_PUBLISH_SQL = f"WITH {_NUMBERED_CLICKS_CTE} SELECT {_CLICK_TEXT_COLUMNS}, 1700000000 + i // 100 AS ts FROM numbered"


def feed_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clicks, score the stream and return per-second message and positive counts for charting."""
    topic = _publish_clicks(Shop(spark, data_dir))
    output_dir = run_until_drained(
        spark, lambda sink: start_scoring(spark, topic, sink, ACTIVITY_MODEL)
    )
    events_by_second = spark.read.parquet(output_dir).groupBy("event_time")
    return events_by_second.agg(
        F.count("*").alias("messages"), F.sum("prediction").alias("positives")
    )


FEED_TO_SCORES_SQL = f"""
    WITH published AS (
        SELECT 0 AS partition, 0 AS "offset", to_timestamp(ts) AS timestamp, encode(to_json(click)::VARCHAR) AS value
        FROM ({TOPIC_PUBLISH_SQL}) click
    ), {build_events_cte("published")}
    SELECT event_time, count(*) AS messages, sum(prediction)::BIGINT AS positives FROM events GROUP BY event_time
"""
