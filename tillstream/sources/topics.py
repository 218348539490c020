"""Message topics backed by Kafka or by a Parquet log with the same columns."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import integer_divide
from tillstream.sources import files

log = logging.getLogger(__name__)

MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

_KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    """Interface for consuming and publishing messages. Reads return the columns of ``MESSAGE_SCHEMA``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages from the earliest offsets to the current end offsets."""

    def stream(self, spark: SparkSession, only_new: bool = False) -> DataFrame:
        """Stream from the earliest offsets, or from the current end offsets if ``only_new`` is set."""

    def publish(self, messages: DataFrame) -> None:
        """Append keyless messages with the columns ``position`` (zero-based), ``timestamp`` and ``value``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package matching the Spark version.

    ``options`` are passed to the connector, e.g. security settings, ``maxOffsetsPerTrigger`` to limit
    micro-batch size, or ``minPartitions`` to increase read parallelism for a topic with few partitions.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = self._connect(spark.read)
        return reader.options(
            subscribe=self.name, startingOffsets="earliest", endingOffsets="latest"
        ).load()

    def stream(self, spark: SparkSession, only_new: bool = False) -> DataFrame:
        starting_offsets = "latest" if only_new else "earliest"
        return (
            self._connect(spark.readStream)
            .options(subscribe=self.name, startingOffsets=starting_offsets)
            .load()
        )

    def publish(self, messages: DataFrame) -> None:
        self._connect(messages.select("value").write).options(topic=self.name).save()

    def _connect(self, builder):
        return builder.format("kafka").options(
            **{"kafka.bootstrap.servers": self.brokers, **self.options}
        )


@dataclass(frozen=True)
class MessageLog:
    """A Parquet-backed topic, for archived topics and for running without a broker.

    If ``name`` is set, reads are filtered to that topic. ``options`` are passed to Spark's file stream source,
    e.g. ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``. ``tasks`` repartitions messages across that many
    tasks, for when there are too few files to parse on all cores. Concurrent publishers are not supported.
    """

    path: str
    name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 3
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._own(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession, only_new: bool = False) -> DataFrame:
        if not files.exists(spark, self.path):
            log.warning("There is no message log at %s yet.", self.path)
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**self.options)
        messages = self._own(reader.parquet(files.to_glob_pattern(self.path)))
        if not only_new:
            return messages
        end_offsets = self._end_offsets(spark)
        in_new_partition = ~F.col("partition").isin(list(end_offsets))
        # The first filter is implied by the second, but can be pushed down to skip old Parquet files.
        recent_messages = messages.filter(
            in_new_partition | (F.col("offset") > min(end_offsets.values(), default=0))
        )
        return recent_messages.filter(
            in_new_partition | (F.col("offset") > _lookup_partition_offset(end_offsets))
        )

    def publish(self, messages: DataFrame) -> None:
        if self.name is None:
            raise ValueError("Publishing needs a topic name.")
        next_offset = F.coalesce(
            _lookup_partition_offset(self._end_offsets(messages.sparkSession)) + 1,
            F.lit(0),
        )
        records = messages.withColumn(
            "partition", (F.col("position") % self.partitions).cast("int")
        ).select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(self.name).alias("topic"),
            "partition",
            (next_offset + integer_divide(F.col("position"), self.partitions)).alias(
                "offset"
            ),
            "timestamp",
        )
        records.write.mode("append").parquet(self.path)

    def _own(self, messages: DataFrame) -> DataFrame:
        if self.name is not None:
            messages = messages.filter(F.col("topic") == self.name)
        return (
            messages.repartition(self.tasks, "partition", "offset")
            if self.tasks
            else messages
        )

    def _end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the current maximum offset of each partition."""
        if not files.exists(spark, self.path):
            return {}
        return dict(
            self.read(spark).groupBy("partition").agg(F.max("offset")).collect()
        )


def _lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    offset_map = F.create_map(*map(F.lit, chain.from_iterable(offsets.items()))).cast(
        "map<int, bigint>"
    )
    return offset_map[F.col("partition")]


def open_topic(
    source: str, name: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]``, or a Parquet message log for any other path."""
    if source.startswith(_KAFKA_SCHEME):
        return KafkaTopic(source.removeprefix(_KAFKA_SCHEME), name, options or {})
    return MessageLog(source, name, options or {})
