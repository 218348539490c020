"""Streaming jobs that score a topic into Parquet, with deduplication, validation and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.clock import shop_date
from tillstream.functions.payloads import payload_field
from tillstream.operators.messages import MESSAGE_ID_COLUMNS, parse_events
from tillstream.operators.scoring import Predictor, predict_zero
from tillstream.sources.topics import Topic
from tillstream.streaming.sinks import Sink

_DEDUP_SALTS = 64
_DEAD_LETTER_SCHEMA = (
    "partition int, offset bigint, reason string, value string, verdict string"
)


def build_scored_stream(
    spark: SparkSession, topic: Topic, model: Predictor | None = None
) -> DataFrame:
    """Parse and score the topic from its earliest offsets. Without a model, every prediction is 0."""
    return parse_events(topic.stream(spark)).transform(model or predict_zero)


def start_scoring(
    spark: SparkSession, topic: Topic, sink: Sink, model: Predictor | None = None
) -> StreamingQuery:
    """Append all messages, including malformed ones, to Parquet with the model's output columns.

    The other columns are ``partition``, ``offset``, ``value``, ``timestamp``, ``json`` and ``event_time``.
    The job is stateless, so it can be restarted with a different model.
    """
    return sink.append(build_scored_stream(spark, topic, model))


def start_deduplicated_scoring(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    model: Predictor | None = None,
    remember_for: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_scoring`, but deduplicate by ``event_id`` and drop messages without one.

    IDs stay in state indefinitely unless ``remember_for`` (e.g. ``"7 days"``) bounds it with a watermark
    on the record timestamp. Deduplication runs on a salted key first, so that duplicates from a producer
    stuck in a retry loop are spread over many tasks. A parsed payload is larger than the raw body, so only
    the body is shuffled, and it is parsed again after deduplication.
    """
    messages = (
        parse_events(topic.stream(spark))
        .withColumns(
            {
                "event_id": payload_field("event_id"),
                "salt": F.pmod(F.xxhash64(*MESSAGE_ID_COLUMNS), _DEDUP_SALTS),
            }
        )
        .filter(F.col("event_id") != "")
        .drop("json", "event_time")
    )
    if remember_for:
        messages = messages.withWatermark("timestamp", remember_for)
    for keys in (["event_id", "salt"], ["event_id"]):
        messages = (
            messages.dropDuplicatesWithinWatermark(keys)
            if remember_for
            else messages.dropDuplicates(keys)
        )
    events = parse_events(messages).withColumn("event_id", payload_field("event_id"))
    return sink.append(events.transform(model or predict_zero))


def start_validated_scoring(
    spark: SparkSession, topic: Topic, sink: Sink, model: Predictor | None = None
) -> StreamingQuery:
    """Score messages that have an event time and quarantine the rest with a ``reason``.

    The output is partitioned into ``verdict=scored`` and ``verdict=quarantined``. Both are written in one
    pass over the topic and one commit, so each message lands in exactly one partition.
    """
    reason = (
        F.when(F.col("event_time").isNotNull(), None)
        .when(F.col("value").isNull() | (F.col("value") == ""), "no_body")
        .when(F.col("json").isNull(), "no_payload")
        .when(payload_field("ts").isNull(), "no_ts")
        .otherwise("bad_ts")
    )
    verdict = F.when(F.col("reason").isNull(), "scored").otherwise("quarantined")
    validated = (
        build_scored_stream(spark, topic, model)
        .withColumn("reason", reason)
        .withColumn("verdict", verdict)
    )
    return sink.append(validated, partition_by=["verdict"])


def read_valid_events(spark: SparkSession, output: str) -> DataFrame:
    """Return the valid messages scored by :func:`start_validated_scoring`."""
    return (
        spark.read.parquet(output)
        .filter(F.col("verdict") == "scored")
        .drop("verdict", "reason")
    )


def read_dead_letters(spark: SparkSession, output: str) -> DataFrame:
    """Return the messages quarantined by :func:`start_validated_scoring`."""
    output_df = spark.read.schema(_DEAD_LETTER_SCHEMA).parquet(output)
    return output_df.filter(F.col("verdict") == "quarantined").drop("verdict")


def start_archiving(
    spark: SparkSession, scored_path: str, sink: Sink
) -> StreamingQuery:
    """Compact a scoring job's small files into a separate archive partitioned by ``event_date``.

    Run this periodically with ``until_drained``. It follows the scoring job's commit log, so it reads
    only committed files, each exactly once. Rebalancing merges small partitions and splits large ones.
    """
    events = spark.readStream.schema(spark.read.parquet(scored_path).schema).parquet(
        scored_path
    )
    rebalanced = events.withColumn("event_date", shop_date("event_time")).hint(
        "rebalance", "event_date"
    )
    return sink.append(rebalanced, partition_by=["event_date"])


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the message count, positive prediction count and first and last event time per ``event_date``."""
    events = spark.read.schema(
        "event_time timestamp, prediction int, event_date date"
    ).parquet(archive_path)
    return events.groupBy("event_date").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("prediction") == 1).alias("positives"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
