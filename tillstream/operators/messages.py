"""Decoding topic messages, and reading a topic back as a table."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import optimization_barrier
from tillstream.functions.payloads import epoch_time, payload_field, parse_payload
from tillstream.functions.text import non_empty
from tillstream.operators.ordering import with_row_index, with_preceding_aggregates
from tillstream.sources.workspace import materialize

log = logging.getLogger(__name__)

# The unique key of a message, and the sort order in which messages are presented.
MESSAGE_ID_COLUMNS = ("partition", "offset")
MESSAGE_SORT_COLUMNS = ("timestamp", "partition", "offset")

# The payload keys of a click event, excluding ts.
CLICK_FIELDS = (
    "event_id",
    "session_id",
    "customer_id",
    "event_name",
    "traffic_source",
    "product_id",
    "quantity",
    "search_text",
    "dwell_min",
)

# The output schema of parse_events.
EVENT_SCHEMA = "partition int, offset bigint, value string, timestamp timestamp, json map<string, string>, event_time timestamp"


def decode_bodies(messages: DataFrame) -> DataFrame:
    """Return each message's ``partition``, ``offset``, UTF-8 decoded body (``value``) and record ``timestamp``."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    return messages.select(*MESSAGE_ID_COLUMNS, text.alias("value"), "timestamp")


def parse_events(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages and add ``json`` and ``event_time``.

    No messages are dropped. ``json`` is null if the body is not a JSON object, and ``event_time``
    is null if ``ts`` is missing or invalid.
    """
    return (
        decode_bodies(messages)
        .withColumn("json", optimization_barrier(parse_payload(F.col("value"))))
        .withColumn("event_time", epoch_time(payload_field("ts")))
    )


def as_clicks(events: DataFrame) -> DataFrame:
    """Project parsed events onto the click file's columns: its fields as strings (null if empty) and ``ts``."""
    fields = (non_empty(payload_field(name)).alias(name) for name in CLICK_FIELDS)
    return events.select(*MESSAGE_ID_COLUMNS, *fields, F.col("event_time").alias("ts"))


def delay_seconds() -> Column:
    """Return the seconds from event time to record timestamp; negative if the producer's clock was ahead."""
    return F.unix_seconds("timestamp") - F.unix_seconds("event_time")


def explode_payload_fields(events: DataFrame) -> DataFrame:
    """Return one row per event and payload key. An event without keys yields one row with a null ``field_name``."""
    return events.select(
        *MESSAGE_ID_COLUMNS,
        F.explode_outer("json").alias("field_name", "field_value"),
        F.col("json").isNotNull().alias("has_payload"),
    )


def limit_messages(messages: DataFrame, max_messages: int | None) -> DataFrame:
    """Return the first ``max_messages`` by record timestamp, partition and offset; None or 0 means no limit.

    Only those three columns are sorted, which avoids shuffling the message bodies.
    """
    if not max_messages:
        return messages
    sort_key = F.struct(*MESSAGE_SORT_COLUMNS)
    cutoff = (
        messages.select(*MESSAGE_SORT_COLUMNS)
        .orderBy(*MESSAGE_SORT_COLUMNS)
        .limit(max_messages)
        .agg(F.max(sort_key))
    )
    return messages.filter(sort_key <= cutoff.scalar())


def preview_messages(messages: DataFrame, max_messages: int | None = 100) -> DataFrame:
    """Return the first ``max_messages`` as text, with a 1-based ``position``; None or 0 means no limit."""
    indexed = with_row_index(
        materialize(limit_messages(decode_bodies(messages), max_messages)),
        MESSAGE_SORT_COLUMNS,
    )
    return indexed.select(
        (F.col("position") + 1).cast("int").alias("position"),
        *MESSAGE_ID_COLUMNS,
        "timestamp",
        "value",
    )


def collect_payload_keys(events: DataFrame) -> list[str]:
    """Return the distinct payload keys by descending frequency, breaking ties by key."""
    counts = (
        events.select(F.explode(F.map_keys("json")).alias("key"))
        .groupBy("key")
        .count()
        .collect()
    )
    return [
        key for key, _ in sorted(counts, key=lambda row: (-row["count"], row["key"]))
    ]


def column_names(keys: Sequence[str]) -> dict[str, str]:
    """Map keys to unique column names. Spark names are case-insensitive, so later collisions get underscores appended."""
    key_by_lower_name: dict[str, str | None] = {
        f"_{name}": None for name in MESSAGE_ID_COLUMNS
    }
    for key in keys:
        key_by_lower_name.setdefault(key.lower(), key)
    names = {}
    for key in keys:
        names[key] = key
        while key_by_lower_name.setdefault(names[key].lower(), key) != key:
            names[key] += "_"
    return names


def flatten_payload(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``_partition`` and ``_offset`` followed by one string column per key. Also supports streams.

    Logs a warning listing any keys that :func:`column_names` had to rename.
    """
    names = column_names(keys)
    if renamed := {key: name for key, name in names.items() if name != key}:
        log.warning("Keys that clash with another column were renamed: %s", renamed)
    # SQL strings need only one Spark call for any number of columns. Hex-encoding the keys avoids escaping.
    field_exprs = (f"json[CAST(X'{key.encode().hex()}' AS STRING)]" for key in names)
    id_exprs = [f"`{name}`" for name in MESSAGE_ID_COLUMNS]
    return events.selectExpr(*id_exprs, *field_exprs).toDF(
        *(f"_{name}" for name in MESSAGE_ID_COLUMNS), *names.values()
    )


def snapshot(
    messages: DataFrame,
    max_messages: int | None = None,
    expected_keys: Sequence[str] = (),
) -> DataFrame:
    """Return messages as a wide table with a column for every payload key found and each of ``expected_keys``.

    When keys differ only in case, the expected key keeps its name, falling back to the most frequent.
    The bodies are materialized first, so that the keys and the rows come from the same messages even
    while the topic grows.
    """
    bodies = limit_messages(messages, max_messages).select(
        *MESSAGE_SORT_COLUMNS, "value"
    )
    events = parse_events(materialize(bodies))
    return flatten_payload(events, [*expected_keys, *collect_payload_keys(events)])


def profile_payload_columns(messages: DataFrame) -> DataFrame:
    """Return the populated, empty and missing value counts and the first-seen timestamp of each payload key."""
    message_count = messages.agg(F.count("*")).scalar()
    return (
        parse_events(messages)
        .select("timestamp", F.explode("json").alias("column_name", "cell"))
        .groupBy("column_name")
        .agg(
            F.count_if(F.col("cell") != "").alias("filled"),
            F.count_if(F.col("cell") == "").alias("empty_cells"),
            F.min("timestamp").alias("first_seen"),
        )
        .withColumn(
            "null_cells", message_count - F.col("filled") - F.col("empty_cells")
        )
        .select("column_name", "filled", "empty_cells", "null_cells", "first_seen")
    )


def compute_partition_health(messages: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Count missing offsets, invalid payloads, and late and out-of-order messages per topic partition."""
    flagged_events = materialize(
        parse_events(messages).select(
            *MESSAGE_ID_COLUMNS,
            "event_time",
            F.col("json").isNull().alias("no_payload"),
            (delay_seconds() > late_after_s).alias("late"),
        )
    )
    # Putting the partition first makes the global running maximum reset for each topic partition.
    partition_event_time = F.struct("partition", "event_time")
    is_out_of_order = F.col("event_time").isNotNull() & (
        partition_event_time < F.col("latest_clock")
    )
    return (
        with_preceding_aggregates(
            flagged_events,
            MESSAGE_ID_COLUMNS,
            maxima={"latest_clock": partition_event_time},
        )
        .groupBy("partition")
        .agg(
            F.count("*").alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            (F.max("offset") - F.min("offset") - F.count("*") + 1).alias(
                "missing_offsets"
            ),
            F.count_if("no_payload").alias("no_payload"),
            F.count_if(F.col("event_time").isNull()).alias("no_event_time"),
            F.count_if("late").alias("late"),
            F.count_if(is_out_of_order).alias("out_of_order"),
        )
    )
