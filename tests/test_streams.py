"""Streaming results are consistent across micro-batch boundaries, late data and restarts."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.build import (
    make_arrow_table,
    at,
    write_parquet_atomically,
    make_df,
    make_message,
)
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.streams import (
    delete_last_commit,
    get_last_plan_nodes,
    get_metric,
    replay_topic,
    run_incrementally_with_replay,
    wait_for_available_data,
)
from tillstream.operators.catalog import build_category_lookup
from tillstream.operators.messages import parse_events
from tillstream.operators.scoring import ACTIVITY_MODEL, ThresholdModel
from tillstream.plans import live
from tillstream.plans.revenue import CATEGORY_REVENUE_SQL
from tillstream.plans.scoring import STREAM_DEAD_LETTERS_SQL, stream_dedup_events
from tillstream.sources.shop import SCHEMAS, Shop
from tillstream.streaming import carts, dashboards, payments, scoring, visits
from tillstream.streaming.lateness import LatenessBounds, count_dropped_rows
from tillstream.streaming.tail import RecordingConsumer, start_tail


def publish_messages(topic, *messages):
    write_parquet_atomically(topic.path, make_arrow_table("topic_messages", messages))


@pytest.fixture
def shop(spark, awkward_shop):
    return Shop(spark, awkward_shop)


def test_stream_scoring_matches_batch_scoring(spark, shop, sink):
    replay_topic(shop, sink, scoring.start_scoring, ACTIVITY_MODEL)
    assert_rows_equal(
        spark.read.parquet(sink.output), ACTIVITY_MODEL(parse_events(shop.messages))
    )


def test_new_model_scores_only_new_messages(spark, topic, sink):
    for offset, model in enumerate([None, ThresholdModel(), ThresholdModel(9.0)]):
        publish_messages(topic, make_message(offset, {"a": 5}))
        scoring.start_scoring(spark, topic, sink, model).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(sink.output).select("offset", "prediction"),
        [(0, 0), (1, 1), (2, 0)],
    )


def test_scoring_tolerates_malformed_payloads_and_extreme_timestamps(
    spark, topic, sink
):
    # The malformed payloads are synthetic.
    invalid_utf8 = make_message(0, None) | {"value": b"\xff\xfe{"}
    deeply_nested = make_message(2, '{"a":' + "[" * 9999)
    publish_messages(
        topic, invalid_utf8, make_message(1, {"ts": -62_135_596_800}), deeply_nested
    )
    scoring.start_scoring(spark, topic, sink, ThresholdModel()).awaitTermination()
    output_df = spark.read.parquet(sink.output).select(
        F.left("value", F.lit(3)), "event_time"
    )
    assert_rows_equal(
        output_df, [("\ufffd\ufffd{", None), ('{"t', at("0001-01-01")), ('{"a', None)]
    )


def test_each_message_is_scored_or_dead_lettered(spark, shop, sink):
    replay_topic(shop, sink, scoring.start_validated_scoring, ACTIVITY_MODEL)
    assert_matches_sql(
        scoring.read_dead_letters(spark, sink.output),
        STREAM_DEAD_LETTERS_SQL,
        shop.data_dir,
    )
    valid_df = scoring.read_valid_events(spark, sink.output)
    assert_rows_equal(
        valid_df,
        ACTIVITY_MODEL(parse_events(shop.messages)).filter("event_time IS NOT NULL"),
    )


def assert_events_deduplicated(actual, shop):
    columns = ("event_id", "partition", "offset", "event_time", "prediction")
    scored_df = ACTIVITY_MODEL(parse_events(shop.messages)).withColumn(
        "event_id", F.col("json")["event_id"]
    )
    source_rows, actual = set(collect_rows(scored_df.select(*columns))), collect_rows(
        actual.select(*columns)
    )
    assert sorted(row[0] for row in actual) == sorted(
        {row[0] for row in source_rows} - {None, ""}
    )
    assert source_rows.issuperset(actual)


def test_deduplicates_across_restarts(spark, shop, sink):
    replay_topic(shop, sink, scoring.start_deduplicated_scoring, ACTIVITY_MODEL)
    assert_events_deduplicated(spark.read.parquet(sink.output), shop)


def test_deduplicates_entire_topic(spark, medium_shop):
    assert_events_deduplicated(
        stream_dedup_events(spark, medium_shop), Shop(spark, medium_shop)
    )


@pytest.mark.parametrize("remember_for", [None, "1 hour"])
def test_deduplication_preserves_all_columns(spark, topic, sink, remember_for):
    # The edge-case and malformed payloads are synthetic.
    without_id = [
        None,
        "",
        "{}",
        '{"event_id": null}',
        '{"event_id": ""}',
        '{"event_id": "a", "ts": 1',
    ]
    duplicates = [{"event_id": "a", "ts": 5, "n": 2}, {"event_id": "a"}]
    with_id = [*duplicates, {"event_id": 7}, "{'event_id': 'a', 'event_id': 'A'}"]
    invalid_utf8 = make_message(99, None) | {
        "value": b'{"event_id": "\xff", "ts": "soon"}'
    }
    publish_messages(
        topic,
        invalid_utf8,
        *(
            make_message(offset, payload)
            for offset, payload in enumerate(without_id + with_id)
        ),
    )
    scoring.start_deduplicated_scoring(
        spark, topic, sink, ACTIVITY_MODEL, remember_for
    ).awaitTermination()
    output_df = spark.read.parquet(sink.output)
    assert (
        output_df.columns
        == "partition offset value timestamp json event_time event_id prediction".split()
    )
    assert_rows_equal(
        output_df.select("event_id"), [("a",), ("7",), ("A",), ("\ufffd",)]
    )
    scored_df = ACTIVITY_MODEL(parse_events(topic.read(spark)))
    assert_rows_equal(
        output_df.drop("event_id"),
        scored_df.join(output_df, ["partition", "offset"], "left_semi"),
    )


def test_deduplicates_hot_key_without_shuffling_parsed_payloads(spark, topic, sink):
    publish_messages(
        topic,
        *(
            make_message(offset, {"event_id": "a", "ts": offset})
            for offset in range(2000)
        ),
    )
    query = scoring.start_deduplicated_scoring(spark, topic, sink, ACTIVITY_MODEL)
    query.awaitTermination()
    assert spark.read.parquet(sink.output).count() == 1
    id_exchange, salt_exchange = (
        node for node in get_last_plan_nodes(query) if node.nodeName() == "Exchange"
    )
    assert get_metric(id_exchange, "shuffleRecordsWritten") <= 64
    assert not any(
        "map<" in node.schema().catalogString() for node in (id_exchange, salt_exchange)
    )


def test_deduplication_state_expires_after_retention_period(spark, topic, sink):
    hour = 3600
    for batch in (
        [(0, "a", hour), (1, "a", hour + 1)],
        [(2, "b", 9 * hour)],
        [(3, "a", 10 * hour)],
    ):
        publish_messages(
            topic,
            *(
                make_message(offset, {"event_id": event_id}, recorded=ts)
                for offset, event_id, ts in batch
            ),
        )
        scoring.start_deduplicated_scoring(
            spark, topic, sink, remember_for="1 hour"
        ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(sink.output).select("event_id"), [("a",), ("b",), ("a",)]
    )


def test_archives_committed_files_exactly_once(spark, topic, sink, tmp_path):
    archive = replace(
        sink,
        output=str(tmp_path / "archive"),
        checkpoint=str(tmp_path / "archive-checkpoint"),
    )
    for offset in range(4):
        publish_messages(
            topic,
            make_message(offset, {"ts": offset}),
            make_message(offset, "oops", partition=1),
        )
    scoring.start_scoring(
        spark, replace(topic, options={"maxFilesPerTrigger": "1"}), sink
    ).awaitTermination()
    write_parquet_atomically(
        sink.output, pq.read_table(next(Path(sink.output).glob("*.parquet")))
    )

    for _ in range(2):
        scoring.start_archiving(spark, sink.output, archive).awaitTermination()
    expected = [(at(0).date(), 4, 0, at(0), at(3)), (None, 4, 0, None, None)]
    assert_rows_equal(scoring.summarize_archive(spark, archive.output), expected)
    assert_rows_equal(
        spark.read.parquet(archive.output).drop("event_date"),
        spark.read.parquet(sink.output),
    )
    assert len(list(Path(archive.output).glob("event_date=*/*.parquet"))) == 2


def test_prediction_counts_survive_restarts_and_replays(spark, shop, sink):
    replay_topic(shop, sink, dashboards.start_prediction_counts, ACTIVITY_MODEL)
    counts = dashboards.read_prediction_counts(spark, sink.output)
    assert_matches_sql(counts, live.STREAM_PREDICTION_COUNTS_SQL, shop.data_dir)


def test_trending_product_can_leave_and_reenter_top_n(spark, shop, sink):
    replay_topic(shop, sink, partial(dashboards.start_trending_products, top_n=2))
    top_products = dashboards.read_trending_products(spark, sink.output)
    assert_matches_sql(
        top_products,
        f"FROM ({live.STREAM_TRENDING_PRODUCTS_SQL}) WHERE position <= 2",
        shop.data_dir,
    )


def test_region_counts_survive_restarts_and_replays(spark, shop, sink):
    replay_topic(
        shop, sink, dashboards.start_region_predictions, ACTIVITY_MODEL, shop.customers
    )
    counts = dashboards.read_region_predictions(spark, sink.output)
    assert_matches_sql(counts, live.STREAM_REGION_PREDICTIONS_SQL, shop.data_dir)


def test_visits_survive_restarts_and_replays(spark, shop, sink):
    replay_topic(shop, sink, visits.start_visits)
    assert_matches_sql(
        visits.read_visits(spark, sink.output),
        live.STREAM_VISIT_WINDOWS_SQL,
        shop.data_dir,
    )


def test_carts_survive_restarts_and_replays(spark, shop, sink):
    replay_topic(shop, sink, carts.start_carts)
    assert_matches_sql(
        carts.read_carts(spark, sink.output), live.STREAM_CART_STATE_SQL, shop.data_dir
    )


def test_carts_handle_multiple_and_empty_batches(spark, shop, topic, sink):
    messages = pq.read_table(shop.path("topic_messages"))
    for batch in (
        messages[:0],
        *(messages[start : start + 80] for start in range(0, len(messages), 80)),
        messages[:0],
    ):
        write_parquet_atomically(topic.path, batch)
    carts.start_carts(
        spark, replace(topic, options={"maxFilesPerTrigger": "1"}), sink
    ).awaitTermination()
    assert_matches_sql(
        carts.read_carts(spark, sink.output), live.STREAM_CART_STATE_SQL, shop.data_dir
    )


def test_category_revenue_is_idempotent_on_batch_replay(spark, shop, sink, tmp_path):
    input_dir = str(tmp_path / "arrivals")

    def start_query():
        transactions = spark.readStream.schema(SCHEMAS["shop_transactions"]).parquet(
            input_dir
        )
        return dashboards.start_category_revenue(
            transactions, sink, build_category_lookup(shop.products, shop.categories)
        )

    run_incrementally_with_replay(
        shop.path("shop_transactions"), input_dir, sink, start_query
    )
    assert_matches_sql(
        dashboards.read_category_revenue(spark, sink.output),
        CATEGORY_REVENUE_SQL,
        shop.data_dir,
    )


def test_checkouts_match_payments_regardless_of_arrival_order(
    spark, shop, topic, sink, tmp_path
):
    input_dir = str(tmp_path / "arrivals")
    orders = pq.read_table(shop.path("shop_transactions"))
    messages = pq.read_table(shop.path("topic_messages"))
    for folder, rows in (
        (input_dir, orders[:140]),
        (topic.path, messages),
        (input_dir, orders[140:]),
    ):
        write_parquet_atomically(folder, rows)
        transactions = spark.readStream.schema(SCHEMAS["shop_transactions"]).parquet(
            input_dir
        )
        payments.start_checkout_matches(
            spark, topic, sink, transactions
        ).awaitTermination()
        if folder == topic.path:
            delete_last_commit(sink)
    matches = payments.read_checkout_matches(spark, sink.output)
    assert 0 < matches.filter("transaction_id IS NULL").count() < matches.count()
    assert_matches_sql(matches, live.STREAM_CHECKOUT_MATCHES_SQL, shop.data_dir)


def test_prefilters_checkout_candidates_before_parsing(spark, topic, sink, tmp_path):
    # The edge-case and malformed payloads are synthetic.
    checkouts = [
        '{"session_id": "1", "ts": 5, "event_name": "checkout"}',
        '{"session_id": "1", "ts": 5, "event_name": "che\\u0063kout"}',
        "{'session_id': 1, 'ts': '5', 'event_name': 'home', 'event_name': 'checkout'}",
    ]
    false_positives = [
        '{"session_id": "1", "ts": 5, "event_name": "checkout", "event_name": "home"}',
        '{"session_id": "1", "ts": 5, "event_name": "search", "search_text": "checkout"}',
        '{"session_id": null, "ts": 5, "event_name": "checkout"}',
        '{"session_id": "", "ts": 5, "event_name": "checkout"}',
        '{"session_id": "1", "event_name": "checkout"}',
        '{"session_id": "1", "ts": 5, "event_name": "checkout"',
    ]
    non_candidates = [
        None,
        "",
        "{}",
        *['{"session_id": "1", "ts": 5, "event_name": "home"}'] * 50,
    ]
    invalid_utf8 = make_message(99, None) | {
        "value": b'{"x": "\xff\xf0", "event_name": "checkout", "session_id": 1, "ts": 5}'
    }
    publish_messages(
        topic,
        invalid_utf8,
        *(
            make_message(offset, payload)
            for offset, payload in enumerate(
                checkouts + false_positives + non_candidates
            )
        ),
    )
    write_parquet_atomically(
        tmp_path / "shop_transactions.parquet",
        make_arrow_table("shop_transactions", [(9, at(6), None, 1)]),
    )
    query = payments.start_checkout_matches(
        spark, topic, sink, Shop(spark, str(tmp_path)).stream("shop_transactions")
    )
    query.awaitTermination()
    matches = payments.read_checkout_matches(spark, sink.output)
    assert_rows_equal(
        matches.select("offset", "transaction_id"), [(0, 9), (1, 9), (2, 9), (99, 9)]
    )
    parsed_counts = [
        get_metric(node, "numOutputRows")
        for node in get_last_plan_nodes(query)
        if "from_json" in node.simpleString(100)
    ]
    assert max(parsed_counts) == len([invalid_utf8, *checkouts, *false_positives])


def test_payments_are_replicated_only_to_salts_with_checkouts(
    spark, topic, sink, tmp_path
):
    publish_messages(
        topic,
        *(
            make_message(n, {"session_id": str(n), "event_name": "checkout", "ts": 5})
            for n in range(50)
        ),
    )
    orders = [
        {"transaction_id": n, "session_id": n, "created_at": at(6)} for n in range(100)
    ]
    write_parquet_atomically(
        tmp_path / "shop_transactions.parquet",
        make_arrow_table("shop_transactions", orders),
    )
    query = payments.start_checkout_matches(
        spark, topic, sink, Shop(spark, str(tmp_path)).stream("shop_transactions")
    )
    query.awaitTermination()
    matches = payments.read_checkout_matches(spark, sink.output)
    assert_rows_equal(
        matches.select("offset", "transaction_id"), [(n, n) for n in range(50)]
    )
    # State rows per checkout: six time buckets plus two for its salt. Per payment: one, plus one if it has a checkout.
    state_operators = query.lastProgress.stateOperators
    assert (
        sum(operator.numRowsTotal for operator in state_operators)
        <= 50 * (6 + 2) + 100 + 50
    )
    assert all(
        operator.numStateStoreInstances == operator.numShufflePartitions
        for operator in state_operators
    )


@pytest.mark.parametrize("store", ["RocksDB", "HDFSBacked"])
def test_pending_checkout_matches_after_restart_with_each_state_store(
    spark, configure, topic, sink, tmp_path, store
):
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{store}StateStoreProvider"
    )
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    shop = Shop(spark, str(tmp_path))

    def run_checkout_matching():
        payments.start_checkout_matches(
            spark, topic, sink, shop.stream("shop_transactions")
        ).awaitTermination()
        return payments.read_checkout_matches(spark, sink.output).select(
            "transaction_id"
        )

    publish_messages(
        topic, make_message(0, {"session_id": "1", "event_name": "checkout", "ts": 5})
    )
    assert_rows_equal(run_checkout_matching(), [(None,)])
    write_parquet_atomically(
        shop.path("shop_transactions"),
        make_arrow_table("shop_transactions", [(9, at(6), None, 1)]),
    )
    assert_rows_equal(run_checkout_matching(), [(9,)])


def test_later_checkouts_join_each_payment_row_once(spark, topic, sink, tmp_path):
    shop = Shop(spark, str(tmp_path))
    payment_times = (-1, 0, 2699, 2700, 3599, 3600, 3600, 4499, 4499.5, 4500)
    orders = [
        {"transaction_id": int(ts), "session_id": 1, "created_at": at(ts)}
        for ts in payment_times
    ]
    invalid_orders = [
        {"transaction_id": 7, "created_at": at(3600)},
        {"transaction_id": 8, "session_id": 1},
    ]
    write_parquet_atomically(
        shop.path("shop_transactions"),
        make_arrow_table("shop_transactions", orders + invalid_orders),
    )
    checkouts = list(enumerate([-900, 2700, 3599, 3600, 9000] * 8))
    for batch in (checkouts[:5], checkouts[5:]):
        publish_messages(
            topic,
            *(
                make_message(n, {"session_id": "1", "event_name": "checkout", "ts": ts})
                for n, ts in batch
            ),
        )
        payments.start_checkout_matches(
            spark, topic, sink, shop.stream("shop_transactions")
        ).awaitTermination()
    expected = [
        (offset, transaction_id)
        for offset, ts in checkouts
        for transaction_id in [
            int(paid_at) for paid_at in payment_times if ts <= paid_at <= ts + 900
        ]
        or [None]
    ]
    assert_rows_equal(
        payments.read_checkout_matches(spark, sink.output).select(
            "offset", "transaction_id"
        ),
        expected,
    )


def test_skewed_session_join_is_distributed_across_tasks(spark, topic, sink, tmp_path):
    publish_messages(
        topic,
        *(
            make_message(
                offset, {"session_id": "1", "event_name": "checkout", "ts": 800}
            )
            for offset in range(2000)
        ),
    )
    orders = [
        {"transaction_id": n, "session_id": 1, "created_at": at(100 if n else 801)}
        for n in range(2000)
    ]
    write_parquet_atomically(
        tmp_path / "shop_transactions.parquet",
        make_arrow_table("shop_transactions", orders),
    )
    transactions = Shop(spark, str(tmp_path)).stream("shop_transactions")
    payments.start_checkout_matches(spark, topic, sink, transactions).awaitTermination()
    assert_rows_equal(
        payments.read_checkout_matches(spark, sink.output)
        .groupBy("transaction_id")
        .count(),
        [(0, 2000)],
    )
    counts_by_task = (
        spark.read.parquet(sink.output)
        .filter("transaction_id = 0")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in collect_rows(counts_by_task)) < 1000


def test_late_click_merges_two_visits_in_running_stream(spark, topic, sink):
    def publish_and_read_visits(*timestamps):
        publish_messages(
            topic,
            *(make_message(ts, {"customer_id": "7", "ts": ts}) for ts in timestamps),
        )
        wait_for_available_data(query)
        return visits.read_visits(spark, sink.output).select(
            "first_event", "last_event"
        )

    query = visits.start_visits(spark, topic, replace(sink, until_drained=False))
    assert_rows_equal(
        publish_and_read_visits(10, 3610, 5411),
        [(at(10), at(10)), (at(3610), at(3610)), (at(5411), at(5411))],
    )
    assert_rows_equal(
        publish_and_read_visits(1810), [(at(10), at(3610)), (at(5411), at(5411))]
    )
    query.stop()


def test_far_future_event_does_not_advance_watermark(spark, topic, sink):
    day = 86_400
    for batch, drop_reason in (
        ([9 * day, 999 * day], "event_time_ahead"),
        ([9 * day + 1, day], "late"),
    ):
        publish_messages(
            topic, *(make_message(ts, {"ts": ts}, recorded=9 * day) for ts in batch)
        )
        query = dashboards.start_prediction_counts(
            spark, topic, sink, ACTIVITY_MODEL, max_lateness="1 day"
        )
        query.awaitTermination()
        assert count_dropped_rows(query) == {drop_reason: 1}
    assert_rows_equal(
        dashboards.read_prediction_counts(spark, sink.output),
        [(at(9 * day), 2, 0, 0.0)],
    )


@pytest.mark.parametrize(("ahead", "counted"), [("1 day", 1), (None, 2)])
def test_clock_skew_tolerance_is_configurable(spark, topic, sink, ahead, counted):
    publish_messages(
        topic, *(make_message(ts, {"ts": ts}, recorded=0) for ts in (86_400, 86_401))
    )
    bounds = LatenessBounds("1 day", ahead)
    dashboards.start_prediction_counts(
        spark, topic, sink, ACTIVITY_MODEL, max_lateness=bounds
    ).awaitTermination()
    assert_rows_equal(
        dashboards.read_prediction_counts(spark, sink.output).select("messages"),
        [(counted,)],
    )


@pytest.mark.parametrize("job", ["visits", "payments"])
def test_watermark_evicts_old_state(spark, topic, sink, tmp_path, job):
    timestamps = [day * 86_400 for day in range(1, 21)]
    click = {"session_id": "1", "customer_id": "1", "event_name": "checkout"}
    publish_messages(
        topic, *(make_message(ts, click | {"ts": ts}, recorded=ts) for ts in timestamps)
    )
    orders = [
        {
            "transaction_id": s,
            "session_id": 1,
            "created_at": at(s + 60),
            "exported_at": at(s),
        }
        for s in timestamps
    ]
    write_parquet_atomically(
        tmp_path / "shop_transactions.parquet",
        make_arrow_table("shop_transactions", orders),
    )

    if job == "visits":
        query = visits.start_visits(spark, topic, sink, max_lateness="1 hour")
        read_output = visits.read_visits
    else:
        transactions = Shop(spark, str(tmp_path)).stream("shop_transactions")
        query = payments.start_checkout_matches(
            spark, topic, sink, transactions, max_lateness="1 hour"
        )
        read_output = payments.read_checkout_matches
    query.awaitTermination()
    assert read_output(spark, sink.output).dropna().count() == 20
    # State retains the last checkout in six time buckets and the last payment under eight salts.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= (
        3 if job == "visits" else 6 + 8
    )


def test_table_rejects_stream_with_different_checkpoint(spark, topic, sink, tmp_path):
    publish_messages(topic, make_message(0, {"ts": 1}))
    customers = make_df(spark, "shop_customers", [])
    dashboards.start_region_predictions(
        spark, topic, sink, ACTIVITY_MODEL, customers
    ).awaitTermination()
    conflicting_sink = replace(sink, checkpoint=str(tmp_path / "new"))
    with pytest.raises(RuntimeError, match="another checkpoint"):
        dashboards.start_region_predictions(
            spark, topic, conflicting_sink, ACTIVITY_MODEL, customers
        )


def test_starting_stream_preserves_session_config(spark, topic, sink):
    publish_messages(topic, make_message(0, {}))
    original_conf = spark.conf.getAll
    carts.start_carts(spark, topic, sink).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_tail_stops_at_max_messages_and_does_not_persist_offsets(spark, topic):
    for offset in (0, 2, 4):
        publish_messages(
            topic, make_message(offset, {}), make_message(offset + 1, "oops")
        )
    throttled_topic = replace(topic, options={"maxFilesPerTrigger": "1"})
    for limit, expected in ((3, 3), (0, 6)):
        consumer = RecordingConsumer(spark)
        assert start_tail(
            spark,
            throttled_topic,
            consumer,
            max_messages=limit,
            until_drained=not limit,
        ).awaitTermination(120)
        assert (
            consumer.received().select("offset").distinct().count()
            == consumer.received().count()
            == expected
        )


def test_tail_identifies_new_messages_by_offset(spark, topic):
    publish_messages(topic, make_message(5, "old", recorded=9))
    consumer = RecordingConsumer(spark)
    query = start_tail(spark, topic, consumer, only_new=True)
    publish_messages(
        topic,
        make_message(6, "new", recorded=1),
        make_message(0, "new partition", partition=1),
    )
    wait_for_available_data(query)
    query.stop()
    assert_rows_equal(
        consumer.received().select("value"), [("new",), ("new partition",)]
    )
