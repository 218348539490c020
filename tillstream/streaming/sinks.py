"""Streaming sinks with exactly-once output across stops, restarts and executor failures."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.sources import files
from tillstream.sources.keyed_table import SingleWriterTable, KeyedTable
from tillstream.sources.workspace import cached, create_scratch_folder

# Writes a micro-batch to a table as the given version.
BatchUpdater = Callable[[KeyedTable, DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Keep state on local disk instead of the heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER_CLASS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use one state store per partition instead of four for stream-stream joins. Requires RocksDB.
_JOIN_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}


@dataclass(frozen=True)
class Sink:
    """A stream's output directory, checkpoint directory and trigger. The two directories must be used as a pair.

    With ``until_drained``, the stream processes all available data and terminates. Otherwise it triggers
    a micro-batch every ``interval`` until stopped. ``tidy_after_s`` is passed to :class:`SingleWriterTable`.
    """

    output: str
    checkpoint: str
    until_drained: bool = False
    interval: str = "0 seconds"
    tidy_after_s: float | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, until_drained: bool = True) -> "Sink":
        """Create a sink in shared scratch space for a run that will not be resumed."""
        scratch_dir = create_scratch_folder(spark, "stream")
        return cls(f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", until_drained)

    def within(self, name: str) -> "Sink":
        """Return a copy of this sink that writes to a subdirectory of its output."""
        return replace(self, output=f"{self.output}/{name}")

    def table(self, spark: SparkSession, keys: Sequence[str]) -> KeyedTable:
        """Open the output directory as a keyed table with this stream as its only writer."""
        return SingleWriterTable(spark, self.output, keys, self.tidy_after_s)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StreamingQuery:
        """Append the stream to Parquet. Spark readers of the output directory see only committed batches."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", self.output)
            .partitionBy(*partition_by)
        )
        return self._start(df, writer)

    def each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        return self._start(
            df, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def maintain(
        self,
        df: DataFrame,
        keys: Sequence[str],
        update: BatchUpdater = KeyedTable.upsert,
        follow_up: Callable[[KeyedTable], None] | None = None,
    ) -> StreamingQuery:
        """Update a keyed table from the stream, writing one version per batch so that replays are idempotent.

        ``follow_up`` refreshes downstream tables after each batch, including replayed ones.
        """
        table = self.table(df.sparkSession, keys)
        if table.version() and not files.child_names(table.spark, self.checkpoint):
            raise RuntimeError(
                f"{self.output} was written under another checkpoint than {self.checkpoint}."
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table_version = table.version()
            if table_version == batch_id:
                update(table, batch_df, batch_id + 1)
            elif table_version == batch_id + 1:
                # The batch is already written, but it must be consumed for the streaming state to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"{self.output} holds {table_version} batches, but its checkpoint is at {batch_id}."
                )
            if follow_up:
                follow_up(table)

        return self.each_batch(df, process_batch)

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Aggregate each micro-batch by key and add the results to the stored running totals.

        ``aggregate`` runs as a batch query, so it can aggregate before joining and use adaptive
        query execution, neither of which a streaming aggregation allows.
        """

        def upsert_totals(table: KeyedTable, batch_df: DataFrame, version: int) -> None:
            if version == 1:
                table.upsert(aggregate(batch_df), version)
                return
            with cached(aggregate(batch_df)) as deltas:
                sums = (
                    F.sum(name).alias(name)
                    for name in deltas.columns
                    if name not in keys
                )
                existing_totals = table.read(deltas.select(*keys))
                table.upsert(
                    deltas.unionByName(existing_totals).groupBy(*keys).agg(*sums),
                    version,
                )

        return self.maintain(df, keys, upsert_totals)

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_drained
            else {"processingTime": self.interval}
        )
        with _stream_defaults(df.sparkSession):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def run_until_drained(
    spark: SparkSession, start_query: Callable[[Sink], StreamingQuery]
) -> str:
    """Process all available data into a temporary sink and return its output directory."""
    sink = Sink.temporary(spark)
    start_query(sink).awaitTermination()
    return sink.output


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a streaming query copies at startup."""
    defaults = _STATE_SETTINGS | (
        _JOIN_SETTINGS
        if spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS)
        == _ROCKSDB_PROVIDER_CLASS
        else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
