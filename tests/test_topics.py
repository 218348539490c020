"""Tests for publishing to and reading from topics."""

import csv
import json
from unittest.mock import Mock

import pytest

from tests.build import make_df, make_message
from tests.compare import assert_rows_equal, collect_rows
from tillstream.operators.feed import (
    ReplaySchedule,
    publish_csv,
    publish_rows,
    with_replay_times,
)
from tillstream.operators.messages import preview_messages, snapshot
from tillstream.sources.topics import KafkaTopic, MessageLog, open_topic


@pytest.fixture
def log(tmp_path):
    return MessageLog(str(tmp_path / "log"), "clicks")


@pytest.mark.parametrize(
    ("batch_size", "seconds"),
    [
        (3, [0, 1, 2, 5, 6]),
        (9, [*range(9), 5, 6]),
        (11, [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 6]),
    ],
)
def test_remaining_rows_carry_over_to_next_batch(spark, batch_size, seconds):
    df = make_df(
        spark,
        "row_no bigint, ts string",
        [(7**power, "old") for power in range(len(seconds))],
    )
    timestamped_df = with_replay_times(df, ["row_no"], ReplaySchedule(0, batch_size))
    assert [ts for _, ts, _ in sorted(collect_rows(timestamped_df))] == seconds


def test_replay_schedule_rejects_zero_pause():
    with pytest.raises(ValueError):
        ReplaySchedule(0, pause_s=0)


def test_publish_csv_preserves_line_order_across_splits(
    spark, configure, tmp_path, log
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    edge_case_fields = {"": "unnamed", "_metadata": "", "TS": "kept", "ts": "replaced"}
    rows = [
        {"position": str(n), "app.note": 'é "x", \\ ' * (n % 3), **edge_case_fields}
        for n in range(900)
    ]
    (tmp_path / "clicks").mkdir()
    for filename, file_rows in (("a.csv", rows[:200]), ("b.csv", rows[200:])):
        with open(
            tmp_path / "clicks" / filename, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, rows[0])
            writer.writeheader()
            writer.writerows(file_rows)

    publish_csv(
        spark,
        str(tmp_path / "clicks"),
        log,
        ReplaySchedule(1000, batch_size=1, pause_s=1),
    )
    payloads = [
        json.loads(value)
        for (value,) in collect_rows(
            log.read(spark).orderBy("offset", "partition").select("value")
        )
    ]
    assert payloads == [row | {"ts": 1000 + n} for n, row in enumerate(rows)]


@pytest.mark.parametrize(
    ("multi_line", "middle", "note"), [(False, "\t", "\t"), (True, '"b\nb"', "b\nb")]
)
def test_publish_csv_skips_blank_lines_without_timestamp_gaps(
    spark, tmp_path, log, multi_line, middle, note
):
    (tmp_path / "clicks.csv").write_text(f"\nnote\na\n\n{middle}\nnote\n")
    publish_csv(
        spark,
        str(tmp_path / "clicks.csv"),
        log,
        ReplaySchedule(0, batch_size=1, pause_s=1),
        multi_line,
    )
    payloads = [
        json.loads(value) for (value,) in collect_rows(log.read(spark).select("value"))
    ]
    assert_rows_equal(
        [(payload["ts"], payload["note"]) for payload in payloads],
        enumerate(["a", note, "note"]),
    )


def test_publish_continues_offsets_per_topic_partition(spark, log):
    other_topic = MessageLog(log.path, "other")
    for topic, count in ((log, 2), (other_topic, 1), (log, 4)):
        publish_rows(
            spark.range(count).selectExpr("id", "id AS n"),
            ["id"],
            topic,
            ReplaySchedule(0),
        )
    partition_offsets = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2)]
    assert_rows_equal(
        log.read(spark).select("key", "partition", "offset"),
        [(None, *pair) for pair in partition_offsets],
    )


def test_snapshot_has_one_column_per_key(spark):
    payloads = [
        {"a": "1", "app.v": "", "offset": "x"},
        {"A": "2", "größe": None, "_offset": "y"},
        "oops",
        None,
    ]
    messages = make_df(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    snapshot_df = snapshot(messages, expected_keys=["a", "absent"])
    assert snapshot_df.columns == [
        "_partition",
        "_offset",
        "a",
        "absent",
        "A_",
        "_offset_",
        "app.v",
        "größe",
        "offset",
    ]
    assert_rows_equal(
        snapshot_df.select("_offset", "a", "A_", "`app.v`", "offset"),
        [
            (0, "1", None, "", "x"),
            (1, None, "2", None, None),
            (2, *[None] * 4),
            (3, *[None] * 4),
        ],
    )
    assert snapshot(messages, max_messages=1).columns[2:] == ["a", "app.v", "offset"]
    assert_rows_equal(snapshot(messages.limit(0)), [])


def test_snapshot_supports_large_number_of_keys(spark):
    payloads = [{f"k{i}": "x" for i in range(10_001)}, {"k7": "y"}]
    snapshot_df = snapshot(
        make_df(
            spark,
            "topic_messages",
            [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        )
    )
    assert len(snapshot_df.columns) == 10_003
    assert_rows_equal(snapshot_df.select("k7", "k10000"), [("x", "x"), ("y", None)])


def test_snapshot_prefers_most_frequent_key_on_case_collision(spark, caplog):
    payloads = [
        {"event_id": "1"},
        {"event_id": "2"},
        {"Event_ID": "stray", "event_id_": "own", "`${a}'": "odd"},
    ]
    snapshot_df = snapshot(
        make_df(
            spark,
            "topic_messages",
            [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        )
    )
    assert snapshot_df.columns[2:] == ["event_id", "Event_ID__", "`${a}'", "event_id_"]
    assert_rows_equal(
        snapshot_df,
        [
            (0, 0, "1", *[None] * 3),
            (0, 1, "2", *[None] * 3),
            (0, 2, None, "stray", "odd", "own"),
        ],
    )
    assert "{'Event_ID': 'Event_ID__'}" in caplog.text


@pytest.mark.parametrize(("cap", "count"), [(2, 2), (9, 3), (0, 3), (None, 3)])
def test_preview_orders_by_timestamp_then_partition(spark, cap, count):
    rows = [
        make_message(0, "c", recorded=2),
        make_message(9, "b", partition=1, recorded=1),
        make_message(1, "a", recorded=1),
    ]
    preview_df = preview_messages(make_df(spark, "topic_messages", rows), cap).select(
        "position", "value"
    )
    assert_rows_equal(preview_df, [(1, "a"), (2, "b"), (3, "c")][:count])
    assert preview_df.dtypes[0] == ("position", "int")


class RecordingBuilder:
    """Fake Spark reader or writer that records its options, since the tests have no Kafka broker."""

    def __init__(self):
        self.settings = {}
        self.load = self.save = Mock()

    def format(self, name):
        return self.options(format=name)

    def options(self, **options):
        self.settings |= options
        return self


def test_kafka_connector_settings():
    topic = open_topic("kafka://a:9092,b:9092", "clicks", {"minPartitions": "64"})
    assert isinstance(topic, KafkaTopic) and isinstance(
        open_topic("s3a://logs/clicks", "clicks"), MessageLog
    )
    spark = Mock(read=RecordingBuilder(), readStream=RecordingBuilder())
    messages = Mock()
    messages.select.return_value.write = writer = RecordingBuilder()
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "minPartitions": "64",
    }

    topic.read(spark)
    offset_options = {"startingOffsets": "earliest", "endingOffsets": "latest"}
    assert (
        spark.read.settings == common_options | {"subscribe": "clicks"} | offset_options
    )
    for only_new, starting_offsets in ((False, "earliest"), (True, "latest")):
        topic.stream(spark, only_new)
        assert spark.readStream.settings == common_options | {
            "subscribe": "clicks",
            "startingOffsets": starting_offsets,
        }
    topic.publish(messages)
    messages.select.assert_called_once_with("value")
    assert (
        writer.settings == common_options | {"topic": "clicks"} and writer.save.called
    )
