"""Test the physical plan properties that determine whether the jobs scale."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillstream.models.recommendations import Recommender
from tillstream.operators.affinity import find_co_purchased_pairs
from tillstream.operators.feed import ReplaySchedule, publish_csv
from tillstream.operators.joins import join_skewed
from tillstream.operators.messages import as_clicks, parse_events
from tillstream.operators.ordering import with_row_index
from tillstream.plans import all_queries
from tillstream.sources.keyed_table import KeyedTable
from tillstream.sources.shop import Shop

QUERIES = all_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(node) -> int:
    """Return the total number of rows read by the file scans of an executed plan."""
    name = node.nodeName()
    if name.startswith("Scan"):
        return node.metrics().apply("numOutputRows").value()
    if name == "AdaptiveSparkPlan":
        return count_scanned_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return count_scanned_rows(node.plan())
    return sum(
        count_scanned_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def max_shuffle_rows(node) -> int:
    """Return the number of rows written by the largest shuffle in an executed plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return max_shuffle_rows(node.executedPlan())
    if name.endswith("QueryStage"):
        return max_shuffle_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    return max(
        [
            rows_written,
            *(
                max_shuffle_rows(node.children().apply(index))
                for index in range(node.children().size())
            ),
        ]
    )


def test_key_lookup_skips_non_matching_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version in (1, 2, 3):
        table.upsert(
            spark.range(version * 1000, version * 1000 + 1000, numPartitions=1), version
        )
    result = table.read(spark.range(2500, 2510))
    assert len(result.collect()) == 10
    assert count_scanned_rows(result._jdf.queryExecution().executedPlan()) == 1000


def test_key_lookup_skips_files_between_distant_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(10_000, numPartitions=10), 1)
    result = table.read(spark.range(9990, 10_000).union(spark.range(1)))
    assert len(result.collect()) == 11
    assert count_scanned_rows(result._jdf.queryExecution().executedPlan()) == 2000


def test_running_totals_read_their_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = (
        spark.range(5000)
        .selectExpr("id", "-id AS unused")
        .mapInArrow(count_rows, "id bigint, unused bigint")
    )
    assert (
        with_row_index(df, ["id"]).filter("position = id AND id % 2 = 0").count()
        == 2500
    )
    assert rows_read.value == 2 * 5000


def test_attribution_reuses_click_shuffle(spark, small_shop):
    result = QUERIES["last_touch_attribution"](spark, small_shop)
    result.collect()
    assert (
        get_executed_plan(result)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet [row_no")
        == 1
    )


def test_publish_csv_does_not_shuffle_or_sort(spark, tmp_path):
    (tmp_path / "clicks.csv").write_text("page\nhome\ncart\n")
    topic = Mock()
    publish_csv(spark, str(tmp_path), topic, ReplaySchedule(0))
    plan = get_executed_plan(topic.publish.call_args.args[0])
    assert " Exchange" not in plan and "Sort" not in plan


def test_message_limit_does_not_collect_payloads(spark, small_shop):
    plan_lines = get_executed_plan(
        QUERIES["message_limit"](spark, small_shop)
    ).splitlines()
    assert not any("collect_list" in line and "value" in line for line in plan_lines)


def test_topic_scoring_does_not_shuffle_at_any_size(spark, small_shop, large_shop):
    assert not any(
        "Exchange" in get_executed_plan(QUERIES["score_threshold"](spark, shop))
        for shop in (small_shop, large_shop)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_skewed_splits_hot_key_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup = df.groupBy("key").agg(F.max("id").alias("last"))

    def compute_totals(joined):
        result = (
            joined.groupBy("key")
            .agg(*map(F.sum, joined.columns[1:]))
            .filter("`sum(id)` > 89990")
        )
        result.collect()
        return result

    optimized = compute_totals(join_skewed(df, lookup, "key", how))
    baseline = compute_totals(df.join(lookup, "key", how))
    assert "skew=true" in get_executed_plan(optimized)
    assert "skew=true" not in get_executed_plan(baseline)
    assert_rows_equal(optimized, baseline)


def test_frequent_buyers_do_not_inflate_recommendation_shuffle(spark):
    purchases = spark.range(20_000).selectExpr(
        "id % 200 AS customer_id",
        "pmod(hash(id), 1000) AS product_id",
        "timestamp_seconds(id) AS created_at",
    )
    recommendations = Recommender(purchases).recommend()
    assert len(recommendations.collect()) == 200 * 10
    assert (
        0
        < max_shuffle_rows(recommendations._jdf.queryExecution().executedPlan())
        < 2 * 20_000
    )


def test_small_basket_pairs_need_no_extra_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    pairs = find_co_purchased_pairs(
        spark.range(3000).selectExpr(
            "id DIV 10 AS transaction_id", "id % 1000 AS product_id"
        )
    )
    assert len(pairs.collect()) == 100 * 45
    assert max_shuffle_rows(pairs._jdf.queryExecution().executedPlan()) == 0


def test_top_categories_prunes_columns_and_avoids_full_sort(
    spark, configure, small_shop
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(QUERIES["top_categories"](spark, small_shop))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<product_metadata:string>" in plan
    assert "description" not in plan


def test_filters_are_pushed_down_to_scan(spark, configure, small_shop):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "EqualTo(event_name,search)" in get_executed_plan(
        QUERIES["top_search_terms"](spark, small_shop)
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, small_shop):
    assert "10, Partial" in get_executed_plan(
        QUERIES["top_products_per_category"](spark, small_shop)
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_categories",
        "basket_parse",
        "join_category",
        "sales_by_hour",
        "score_threshold",
        "payload_numeric_sum",
    ],
)
def test_json_is_parsed_once_and_in_the_jvm(spark, small_shop, name):
    plan = get_executed_plan(QUERIES[name](spark, small_shop))
    assert plan.count("from_json") == 1
    assert "Python" not in plan


def test_filters_on_payload_fields_do_not_reparse_json(spark, small_shop):
    clicks = as_clicks(parse_events(Shop(spark, small_shop).messages))
    assert (
        get_executed_plan(
            clicks.filter("event_name = 'checkout' AND ts IS NOT NULL")
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "threshold_model_comparison",
        "daily_sales_trend",
        "last_touch_attribution",
        "approx_category_overlap",
    ],
)
def test_queries_avoid_cross_and_nested_loop_joins(spark, small_shop, name):
    plan = get_executed_plan(QUERIES[name](spark, small_shop))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
