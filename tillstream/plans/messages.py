"""Batch queries over the live clickstream topic."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import messages
from tillstream.operators.messages import CLICK_FIELDS, MESSAGE_ID_COLUMNS, parse_events
from tillstream.plans.sql import EVENTS_CTE
from tillstream.sources.shop import Shop

_SNAPSHOT_KEYS = (*CLICK_FIELDS, "ts", "ab_group")

_PAYLOAD_FIELDS_CTE = f"""
    {EVENTS_CTE},
    fields AS (
        SELECT partition, "offset", timestamp,
               unnest(map_keys(payload)) AS field_name, unnest(map_values(payload)) AS field_value
        FROM events
    )"""


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message body to a string, keeping its record timestamp."""
    return messages.decode_bodies(Shop(spark, data_dir).table("topic_messages"))


MESSAGE_DECODE_SQL = (
    f'WITH {EVENTS_CTE} SELECT partition, "offset", value, timestamp FROM documents'
)


def payload_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into string key-value pairs without assuming a fixed schema."""
    return messages.explode_payload_fields(parse_events(Shop(spark, data_dir).messages))


PAYLOAD_MAP_SQL = f"""
    WITH {_PAYLOAD_FIELDS_CTE}
    SELECT partition, "offset", field_name, field_value, payload IS NOT NULL AS has_payload
    FROM events LEFT JOIN fields USING (partition, "offset")
"""


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and delay, or nulls if the producer timestamp is missing or invalid."""
    events = parse_events(Shop(spark, data_dir).messages)
    return events.select(
        *MESSAGE_ID_COLUMNS, "event_time", messages.delay_seconds().alias("delay_s")
    )


EVENT_TIME_SQL = (
    f'WITH {EVENTS_CTE} SELECT partition, "offset", event_time, delay_s FROM events'
)


def message_limit(
    spark: SparkSession, data_dir: str, max_messages: int | None = 100
) -> DataFrame:
    """Preview the first `max_messages` messages in the topic."""
    return messages.preview_messages(
        Shop(spark, data_dir).table("topic_messages"), max_messages
    )


MESSAGE_LIMIT_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT row_number() OVER (ORDER BY timestamp, partition, "offset")::INTEGER AS position,
           partition, "offset", timestamp, value
    FROM documents QUALIFY position <= 100
"""


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click columns from a wide-format snapshot of the entire topic."""
    snapshot = messages.snapshot(
        Shop(spark, data_dir).messages, expected_keys=_SNAPSHOT_KEYS
    )
    return snapshot.select(
        *(snapshot[f"_{name}"].alias(name) for name in MESSAGE_ID_COLUMNS),
        *_SNAPSHOT_KEYS,
    )


TOPIC_SNAPSHOT_SQL = f"""
    WITH {EVENTS_CTE}
    SELECT partition, "offset", {", ".join(f"payload['{key}'] AS {key}" for key in _SNAPSHOT_KEYS)} FROM events
"""


def messages_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column inferred from the topic's evolving payload schema."""
    return messages.profile_payload_columns(Shop(spark, data_dir).messages)


MESSAGES_TO_COLUMNS_SQL = f"""
    WITH {_PAYLOAD_FIELDS_CTE}
    SELECT field_name AS column_name, count(*) FILTER (field_value <> '') AS filled,
           count(*) FILTER (field_value = '') AS empty_cells,
           (SELECT count(*) FROM topic_messages) - count(field_value) AS null_cells, min(timestamp) AS first_seen
    FROM fields GROUP BY field_name
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, invalid payloads, and late or out-of-order events per topic partition."""
    return messages.compute_partition_health(Shop(spark, data_dir).messages)


TOPIC_PARTITION_HEALTH_SQL = f"""
    WITH {EVENTS_CTE},
    clocked AS (SELECT *, max(event_time) OVER (PARTITION BY partition ORDER BY "offset") AS clock FROM events)
    SELECT partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
           last_offset - first_offset + 1 - messages AS missing_offsets, count(*) - count(payload) AS no_payload,
           count(*) - count(event_time) AS no_event_time, count(*) FILTER (delay_s > 60) AS late,
           count(*) FILTER (event_time < clock) AS out_of_order
    FROM clocked GROUP BY partition
"""
