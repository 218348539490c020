from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.build import at, make_df
from tests.compare import assert_rows_equal, collect_rows
from tillstream.operators.ordering import (
    with_next_value,
    with_row_index,
    with_preceding_aggregates,
)

SCHEMA = "visitor string, ts timestamp, id bigint, amount bigint"


def make_sorted_rows(count):
    """Generate rows sorted by (visitor, ts, id), including nulls, ties and extreme IDs."""
    rng = Random(count)
    rows = [
        (
            rng.choice([None, "guest", "guest", 'é"\\', str(rng.randint(1, 30))]),
            rng.choice([None, at(rng.randint(0, 3) / 1e6)]),
            rng.randint(-(2**63), 2**63 - 1),
            rng.choice([None, rng.randint(-5, 1000)]),
        )
        for _ in range(count)
    ]
    return sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[:3]]
    )


@pytest.mark.parametrize("count", [0, 1, 17, 3000])
def test_preceding_sums_and_maxima(spark, count):
    rows = make_sorted_rows(count)
    amounts = [row[3] for row in rows]
    sums = accumulate((amount or 0 for amount in amounts), initial=0)
    maxima = accumulate(
        amounts, lambda *pair: max((x for x in pair if x is not None), default=None)
    )
    result = with_preceding_aggregates(
        make_df(spark, SCHEMA, rows).repartition(3, "id"),
        ["visitor", "ts", "id"],
        sums={"position": F.lit(1), "before": F.col("amount")},
        maxima={"highest": F.col("amount")},
    )
    aggregates = zip(range(count), sums, [None, *maxima], strict=False)
    assert_rows_equal(
        result,
        [row + agg_values for row, agg_values in zip(rows, aggregates, strict=True)],
    )


@pytest.mark.parametrize("count", [0, 1, 17, 3000])
def test_next_value_within_a_group(spark, count):
    rows = make_sorted_rows(count)
    expected = [
        (*row, next_row[3] if next_row and next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], None], strict=False)
    ]
    df = make_df(spark, SCHEMA, rows).repartition(3, "id")
    assert_rows_equal(
        with_next_value(df, "visitor", ["ts", "id"], "amount", "next_amount"), expected
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: with_row_index(df, ["visitor", "ts", "id"], "result"),
        lambda df: with_next_value(df, "visitor", ["ts", "id"], "amount", "result"),
    ],
    ids=["position", "next"],
)
def test_skewed_key_with_equal_timestamps_is_split_across_partitions(
    spark, configure, operation
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(80_000).withColumns(
        {"visitor": F.lit("guest"), "ts": F.lit(0), "amount": F.col("id")}
    )
    partition_sizes = (
        operation(df).groupBy(F.spark_partition_id()).agg(F.count("result"))
    )
    assert max(size for _, size in collect_rows(partition_sizes)) < 80_000 / 3
