"""Batch and streaming scoring of the live clickstream topic. Streaming queries run until the topic is drained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import scoring
from tillstream.operators.messages import (
    MESSAGE_ID_COLUMNS,
    decode_bodies,
    parse_events,
)
from tillstream.operators.scoring import ACTIVITY_MODEL, Predictor, ThresholdModel
from tillstream.plans.inputs import drain_topic
from tillstream.plans.sql import EVENTS_CTE, to_utc
from tillstream.sources.shop import Shop
from tillstream.streaming import scoring as streams
from tillstream.streaming.sinks import run_until_drained
from tillstream.streaming.tail import RecordingConsumer, start_tail


def _score_stream(shop: Shop, model: Predictor | None) -> DataFrame:
    return shop.spark.read.parquet(drain_topic(shop, streams.start_scoring, model))


def payload_numeric_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the numeric values in each payload to produce the threshold model's only feature."""
    return scoring.compute_payload_sums(parse_events(Shop(spark, data_dir).messages))


PAYLOAD_NUMERIC_SUM_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT partition, "offset", len(numbers)::INTEGER AS number_count, numeric_sum, feature_sum FROM events
"""


def score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the stored topic with the threshold model, excluding timestamp and ID fields from the sum."""
    return ACTIVITY_MODEL(parse_events(Shop(spark, data_dir).messages)).select(
        *MESSAGE_ID_COLUMNS, "prediction"
    )


SCORE_THRESHOLD_SQL = (
    f'WITH {EVENTS_CTE} SELECT partition, "offset", prediction FROM events'
)


def threshold_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved threshold model's predictions against actual purchases."""
    shop = Shop(spark, data_dir)
    return scoring.compare_models(
        parse_events(shop.messages), shop.score_models, shop.transactions
    )


THRESHOLD_MODEL_COMPARISON_SQL = f"""
    WITH {EVENTS_CTE},
    scores AS (
        SELECT model_name, coalesce(threshold, 1) AS threshold, nullif(payload['session_id'], '') AS session_id,
               coalesce(list_sum([
                   n.number FOR n IN numbers IF NOT coalesce(list_contains(exclude_keys, n.name), false)
               ]), 0) AS score
        FROM score_models, events WHERE payload IS NOT NULL
    ),
    sessions AS (
        SELECT model_name, count(*) FILTER (score > threshold AND NOT isnan(score)) AS hits,
               CASE WHEN session_id IS NOT NULL THEN session_id IN (
                   SELECT session_id::VARCHAR FROM shop_transactions WHERE session_id IS NOT NULL) END AS bought
        FROM scores GROUP BY model_name, session_id
    )
    SELECT model_name, coalesce(sum(hits), 0)::BIGINT AS positives,
           count(*) FILTER (hits > 0 AND bought) AS true_pos, count(*) FILTER (hits > 0 AND NOT bought) AS false_pos,
           count(*) FILTER (hits = 0 AND bought) AS false_neg, count(*) FILTER (hits = 0 AND NOT bought) AS true_neg
    FROM score_models LEFT JOIN sessions USING (model_name) GROUP BY model_name
"""


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets and return each message's metadata and body size."""
    messages = Shop(spark, data_dir).topic.stream(spark)
    metadata = messages.select(
        "topic",
        *MESSAGE_ID_COLUMNS,
        "timestamp",
        F.octet_length("value").alias("body_bytes"),
    )
    return spark.read.parquet(
        run_until_drained(spark, lambda sink: sink.append(metadata))
    )


STREAM_SOURCE_SQL = f"""
    SELECT topic, partition, "offset", {to_utc("timestamp")} AS timestamp, octet_length(value)::INTEGER AS body_bytes
    FROM topic_messages
"""


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append decoded messages to a checkpointed Parquet sink and read back the output."""
    decoded_messages = decode_bodies(Shop(spark, data_dir).topic.stream(spark))
    return spark.read.parquet(
        run_until_drained(spark, lambda sink: sink.append(decoded_messages))
    )


STREAM_PARQUET_SINK_SQL = (
    f'WITH {EVENTS_CTE} SELECT partition, "offset", value, timestamp FROM documents'
)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job end to end: decode, extract event time, score with the default model and persist."""
    scored = _score_stream(Shop(spark, data_dir), ThresholdModel())
    return scored.select("value", "timestamp", "event_time", "prediction")


STREAM_SCORING_SQL = f"WITH {EVENTS_CTE} SELECT value, timestamp, event_time, default_prediction AS prediction FROM events"


def score_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job without a model, archiving every message with prediction 0."""
    field_count = F.array_size(F.map_keys("json")).alias("field_count")
    archived = _score_stream(Shop(spark, data_dir), None)
    return archived.select(
        "value", "timestamp", field_count, "event_time", "prediction"
    )


SCORE_DEFAULT_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT value, timestamp, cardinality(payload)::INTEGER AS field_count, event_time, 0 AS prediction FROM events
"""


def score_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with a custom predictor, in this case a purchase intent model."""
    scored = _score_stream(Shop(spark, data_dir), scoring.predict_intent)
    return scored.select(*MESSAGE_ID_COLUMNS, "event_time", "probability", "prediction")


SCORE_CUSTOM_SQL = f"""
    WITH {EVENTS_CTE},
    odds AS (
        SELECT *, -2 + CASE WHEN payload['event_name'] IN ('add_to_cart', 'checkout') THEN 3 ELSE 0 END
               + coalesce([n.number FOR n IN numbers IF n.name = 'dwell_min' AND n.number BETWEEN 0 AND 60][1], 0) AS z
        FROM events
    )
    SELECT partition, "offset", event_time, 1 / (1 + exp(-z)) AS probability, (z > 0)::INTEGER AS prediction FROM odds
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each click once, deduplicating producer retries and replays of the source file."""
    output_path = drain_topic(
        Shop(spark, data_dir), streams.start_deduplicated_scoring, ACTIVITY_MODEL
    )
    return spark.read.parquet(output_path).select(
        "event_id", *MESSAGE_ID_COLUMNS, "event_time", "prediction"
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages that failed stream validation, with the rejection reason."""
    output_path = drain_topic(
        Shop(spark, data_dir), streams.start_validated_scoring, ThresholdModel()
    )
    return streams.read_dead_letters(spark, output_path)


STREAM_DEAD_LETTERS_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT partition, "offset",
           CASE WHEN coalesce(value, '') = '' THEN 'no_body' WHEN payload IS NULL THEN 'no_payload'
                WHEN payload['ts'] IS NULL THEN 'no_ts' ELSE 'bad_ts' END AS reason, value
    FROM events WHERE event_time IS NULL
"""


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topic from the earliest offsets and return the messages the consumer received."""
    consumer = RecordingConsumer(spark)
    start_tail(
        spark, Shop(spark, data_dir).topic, consumer, until_drained=True
    ).awaitTermination()
    return consumer.received().select(
        *MESSAGE_ID_COLUMNS, "value", F.col("json").isNotNull().alias("has_payload")
    )


TOPIC_TAIL_SQL = f'WITH {EVENTS_CTE} SELECT partition, "offset", value, payload IS NOT NULL AS has_payload FROM events'
