"""Replay a click file to a topic, with event times that simulate a steady send rate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import named, integer_divide
from tillstream.functions.payloads import encode_payload
from tillstream.operators.ordering import with_row_index
from tillstream.sources.csv_files import read_header, read_numbered_csv
from tillstream.sources.topics import Topic


@dataclass(frozen=True)
class ReplaySchedule:
    """A schedule of ``batch_size`` rows every ``pause_s`` seconds, beginning at epoch second ``start``.

    Each batch is spread over its interval at an integer rate of at least one row per second. Any
    remaining rows overflow into the next batch's interval.
    """

    start: int
    batch_size: int = 500
    pause_s: int = 5

    def __post_init__(self) -> None:
        if self.batch_size < 1 or self.pause_s < 1:
            raise ValueError("batch_size and pause_s must be at least 1.")

    def batch_of(self, position: Column) -> Column:
        """Return the zero-based batch number of the row at ``position``."""
        return integer_divide(position, self.batch_size)

    def second_of(self, position: Column) -> Column:
        """Return the event time, in epoch seconds, of the row at ``position``."""
        rate = max(1, self.batch_size // self.pause_s)
        return (
            self.start
            + self.batch_of(position) * self.pause_s
            + integer_divide(position % self.batch_size, rate)
        )


def with_replay_times(
    df: DataFrame, order_by: Sequence[str], schedule: ReplaySchedule
) -> DataFrame:
    """Add ``batch_no`` and set ``ts`` (epoch seconds) from each row's position when sorted by ``order_by``."""
    position = F.col("_position")
    replay_columns = {
        "batch_no": schedule.batch_of(position),
        "ts": schedule.second_of(position),
    }
    return (
        with_row_index(df, order_by, "_position")
        .withColumns(replay_columns)
        .drop("_position")
    )


def encode_message_body(fields: Mapping[str, Column], epoch_seconds: Column) -> Column:
    """Encode fields as JSON strings (empty for null), with an integer ``ts`` replacing any field of that name."""
    strings = [
        F.coalesce(value.cast("string"), F.lit("")).alias(key)
        for key, value in fields.items()
        if key != "ts"
    ]
    return encode_payload([*strings, epoch_seconds.alias("ts")])


def publish_rows(
    df: DataFrame, order_by: Sequence[str], topic: Topic, schedule: ReplaySchedule
) -> None:
    """Publish every row once, with its replay time. The ``order_by`` columns are not sent."""
    fields = {name: named(name) for name in df.columns if name not in order_by}
    _publish(
        with_row_index(df, order_by, "_position"),
        fields,
        F.col("_position"),
        topic,
        schedule,
    )


def publish_csv(
    spark: SparkSession,
    path: str,
    topic: Topic,
    schedule: ReplaySchedule,
    multi_line: bool = False,
) -> None:
    """Publish a CSV file with any header in line order, or a directory of CSV files in filename order."""
    header = read_header(spark, path, multi_line)
    fields = {name: F.col(f"cell_{index}") for index, name in enumerate(header)}
    _publish(
        read_numbered_csv(spark, path, len(header), multi_line),
        fields,
        F.col("position"),
        topic,
        schedule,
    )


def _publish(
    df: DataFrame,
    fields: Mapping[str, Column],
    position: Column,
    topic: Topic,
    schedule: ReplaySchedule,
) -> None:
    epoch_seconds = schedule.second_of(position)
    messages = df.select(
        position.alias("position"),
        F.timestamp_seconds(epoch_seconds).alias("timestamp"),
        encode_message_body(fields, epoch_seconds).alias("value"),
    )
    topic.publish(messages)
