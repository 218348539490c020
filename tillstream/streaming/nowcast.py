"""Streaming prediction of the next hour's revenue."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.models.nowcast import (
    ACTIVITY_KEYS,
    VISIT_KEYS,
    NowcastModel,
    hourly_activity,
)
from tillstream.operators.messages import MESSAGE_ID_COLUMNS, as_clicks, parse_events
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.topics import Topic
from tillstream.streaming.lateness import (
    MaxLateness,
    interval,
    apply_watermark,
    set_aside,
)
from tillstream.streaming.sinks import Sink

_HOUR_KEYS = ("hour_start",)


def start_nowcast(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    model: NowcastModel,
    max_lateness: MaxLateness = None,
    max_clock_error: str = "7 days",
) -> StreamingQuery:
    """Rescore the sessions changed by each micro-batch and recompute the predictions for their hours.

    The next hour's prediction is refined during the current hour, and late clicks update past predictions.
    A click whose event time differs from its record timestamp by more than ``max_clock_error`` is treated
    as clock skew. It is dropped and counted as ``broken_clock``.
    """
    visits = sink.within("visits").table(spark, VISIT_KEYS)
    predictions = sink.within("predictions").table(spark, _HOUR_KEYS)

    def refresh_predictions(activity: KeyedTable) -> None:
        _refresh_derived_table(visits, activity, "session_id", model.visits)
        _refresh_derived_table(predictions, visits, "hour_start", model.predict)

    record_time = F.col("timestamp")
    tolerance = interval(max_clock_error)
    has_clock_skew = ~F.col("event_time").between(
        record_time - tolerance, record_time + tolerance
    )
    events = apply_watermark(
        set_aside(parse_events(topic.stream(spark)), has_clock_skew, "broken_clock"),
        max_lateness,
    )
    activity_df = hourly_activity(as_clicks(events), MESSAGE_ID_COLUMNS)
    return sink.within("activity").maintain(
        activity_df, ACTIVITY_KEYS, follow_up=refresh_predictions
    )


def read_nowcast(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest prediction for each hour that starts within a cart's lifetime of any click."""
    return KeyedTable(spark, f"{output}/predictions", _HOUR_KEYS).read()


def _refresh_derived_table(
    target: KeyedTable,
    source: KeyedTable,
    group_key: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute and upsert the rows for each ``group_key`` value that has changes in the source."""
    target_version = target.version()
    source_version = source.version()
    if target_version < source_version:
        target.upsert(
            transform(
                source.read(
                    source.changed_keys(after=target_version).select(group_key)
                    if target_version
                    else None
                )
            ),
            source_version,
        )
