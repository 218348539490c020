"""Tail a topic and pass its messages to a consumer callback."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.messages import EVENT_SCHEMA, limit_messages, parse_events
from tillstream.sources.topics import Topic
from tillstream.sources.workspace import cached, create_scratch_folder
from tillstream.streaming.sinks import Sink

# Receives each micro-batch of parsed events as a DataFrame, to show, store or forward from the executors.
Consumer = Callable[[DataFrame], None]


def start_tail(
    spark: SparkSession,
    topic: Topic,
    consumer: Consumer,
    only_new: bool = False,
    max_messages: int | None = None,
    until_drained: bool = False,
) -> StreamingQuery:
    """Stream the topic to ``consumer`` from the earliest offsets, or from the latest if ``only_new`` is set.

    Returns immediately. The stream runs until it is stopped or has delivered ``max_messages``
    (None or 0 means no limit). Each call uses a new checkpoint, so it never resumes a previous run.
    """
    remaining = max_messages
    limit_reached = threading.Event()

    def process_batch(messages: DataFrame, _batch_id: int) -> None:
        nonlocal remaining
        if not max_messages:
            consumer(parse_events(messages))
        elif remaining:
            with cached(limit_messages(messages, remaining)) as limited_messages:
                remaining -= limited_messages.count()
                consumer(parse_events(limited_messages))
            if not remaining:
                limit_reached.set()

    query = Sink.temporary(spark, until_drained).each_batch(
        topic.stream(spark, only_new), process_batch
    )
    if max_messages:
        threading.Thread(
            target=_stop_when_set, args=(query, limit_reached), daemon=True
        ).start()
    return query


def _stop_when_set(query: StreamingQuery, signal: threading.Event) -> None:
    """Stop the query once ``signal`` is set. A batch cannot do this itself, as ``stop()`` waits for the running batch."""
    while query.isActive:
        if signal.wait(timeout=1):
            query.stop()


class RecordingConsumer:
    """A consumer that appends all received events to Parquet in shared scratch space."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark, "received")

    def __call__(self, events: DataFrame) -> None:
        events.write.mode("append").parquet(self._folder)

    def received(self) -> DataFrame:
        """Return the events received so far."""
        return self._spark.read.schema(EVENT_SCHEMA).parquet(self._folder)
