"""Helpers for testing streaming queries with incremental input, restarts and batch replays."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.streaming import StreamingQuery

from tests.build import write_parquet_atomically
from tillstream.sources.shop import Shop
from tillstream.sources.topics import MessageLog
from tillstream.streaming.sinks import Sink


def delete_last_commit(sink: Sink) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the batch was written, forcing a replay."""
    commits_dir = Path(sink.checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_incrementally_with_replay(
    table_path: str,
    source_dir: str,
    sink: Sink,
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Split a table round-robin into three batches and run the query after writing each, replaying the second."""
    table = pq.read_table(table_path)
    for batch_index in range(3):
        write_parquet_atomically(
            source_dir, table.take(list(range(batch_index, len(table), 3)))
        )
        start_query().awaitTermination()
        if batch_index == 1:
            delete_last_commit(sink)


def replay_topic(
    shop: Shop, sink: Sink, start_query: Callable[..., StreamingQuery], *args: object
) -> None:
    """Run ``start_query(spark, topic, sink, *args)`` on the shop's topic via :func:`run_incrementally_with_replay`."""
    topic = MessageLog(f"{sink.output}-topic")
    run_incrementally_with_replay(
        shop.path("topic_messages"),
        topic.path,
        sink,
        lambda: start_query(shop.spark, topic, sink, *args),
    )


def wait_for_available_data(query: StreamingQuery) -> None:
    """Wait for all available data twice, since a source poll that began before it arrived can end the first wait."""
    query.processAllAvailable()
    query.processAllAvailable()


def get_last_plan_nodes(query: StreamingQuery) -> list:
    """Return the physical plan nodes of the query's last micro-batch."""
    nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return nodes


def get_metric(node, name: str) -> int:
    """Return the value of the named SQL metric for an executed plan node."""
    return node.metrics().apply(name).value()
