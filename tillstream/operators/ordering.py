"""Row indexes, running aggregates and lead values over a global sort order, without a large window.

An unpartitioned window runs in one task, and a window per customer or session does the same for
hot keys such as the guest account or a crawler. This module splits rows into ranges of about equal
size at sampled sort keys, so a boundary can fall inside a hot key. Each range is one task's window
and needs only one row from the other ranges. Boundaries affect load balance, never the result.

Every ``order_by`` names integer, double, string or timestamp columns that together identify a row.
They sort ascending, nulls first. The input is read twice, once for sampling and once for the shuffle,
so it must be deterministic, and is worth materializing if its sort keys are expensive to compute.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from tillstream.functions.columns import named, sum_or_zero
from tillstream.sources.workspace import cached

_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 50
_SAMPLES_PER_TASK = 400
_MIN_ROWS_PER_TASK = 100_000


def with_preceding_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add named sums and maxima over all rows strictly before each row.

    Nulls are ignored. With no preceding rows, a sum is 0 and a maximum is null.
    """
    measures = {
        name: _MergeableAggregate(F.sum(value), _null_safe_add)
        for name, value in (sums or {}).items()
    }
    measures |= {
        name: _MergeableAggregate(F.max(value), F.greatest)
        for name, value in (maxima or {}).items()
    }
    ranges = _RangePartitions(df, order_by)
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Spark can't prune columns through a generator, so both branches plan the same shuffle and reuse it.
    shuffled = ranges.one_per_task().select(
        "_range", F.inline(F.array(F.struct(*map(named, df.columns))))
    )
    return (
        shuffled.withColumns(
            {
                name: measure.aggregate.over(preceding_window)
                for name, measure in measures.items()
            }
        )
        .join(
            F.broadcast(_compute_range_offsets(shuffled, ranges.count, measures)),
            "_range",
            "left",
        )
        .withColumns(
            {
                name: measure.merge(F.col("_carried")[name], F.col(name))
                for name, measure in measures.items()
            }
        )
        .drop("_range", "_carried")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 0-based row index."""
    return with_preceding_aggregates(df, order_by, sums={output_col: F.lit(1)})


def with_next_value(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's numeric or string ``value_col`` within each group; null on the group's last row."""
    sort_columns = [group_col, *order_by, value_col]
    ranges = _RangePartitions(df, sort_columns)
    # A boundary is the key of its range's first row, so it is the lead value for the previous range's last row.
    next_in_range = F.lead(ranges.key).over(
        Window.partitionBy("_range").orderBy(*sort_columns)
    )
    next_key = F.col("_next")
    return (
        ranges.one_per_task()
        .withColumn("_next", F.coalesce(next_in_range, F.get(ranges.cuts, "_range")))
        .withColumn(
            output_col,
            F.when(
                next_key[group_col].eqNullSafe(ranges.key[group_col]),
                next_key[value_col],
            ),
        )
        .drop("_range", "_next")
    )


class _MergeableAggregate(NamedTuple):
    """An aggregate expression and the function that merges two of its partial results."""

    aggregate: Column
    merge: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)


class _RangePartitions:
    """Sorted boundaries (``cuts``), and ``rows`` with ``_range``: the number of boundaries at or below their ``key``."""

    def __init__(self, df: DataFrame, order_by: Sequence[str]) -> None:
        timestamp_cols = {
            field.name
            for field in df.schema
            if isinstance(field.dataType, TimestampType)
        }
        self.key = F.struct(
            *(
                F.unix_micros(name).alias(name) if name in timestamp_cols else name
                for name in order_by
            )
        )
        keys = df.select(self.key.alias("key"))
        boundaries = _sample_range_boundaries(keys)
        self.count = len(boundaries) + 1

        # Embed the boundaries as literals, so that every branch of the plan and every retry sees the same ones.
        def to_array_literal(values: list[dict]) -> Column:
            return F.from_json(
                F.lit(json.dumps(values)), ArrayType(keys.schema["key"].dataType)
            )

        # Binary search, unrolled for code generation. Each step embeds only the boundaries that it can reach.
        branch = F.col("_range")
        df = df.withColumns({"_key": self.key, "_range": F.lit(0)})
        for depth in reversed(range(len(boundaries).bit_length())):
            boundary = F.get(
                to_array_literal(boundaries[2**depth - 1 :: 2 ** (depth + 1)]), branch
            )
            df = df.withColumn(
                "_range", 2 * branch + F.when(boundary <= F.col("_key"), 1).otherwise(0)
            )
        self.rows = df.drop("_key")
        self.cuts = to_array_literal(boundaries)

    def one_per_task(self) -> DataFrame:
        return self.rows.repartitionById(self.count, "_range")


def _compute_range_offsets(
    df: DataFrame, range_count: int, measures: Mapping[str, _MergeableAggregate]
) -> DataFrame:
    """For each range, aggregate over all preceding ranges. ``_MAX_RANGES`` bounds the collected list and the result."""
    totals = df.groupBy("_range").agg(
        *(measure.aggregate.alias(name) for name, measure in measures.items())
    )
    sorted_totals = totals.agg(
        F.sort_array(F.collect_list(F.struct(*totals.columns))).alias("totals")
    )
    strides = F.lit([2**power for power in range(range_count.bit_length())])

    def build_prefix_scan(name: str) -> Column:
        """Build an exclusive prefix scan by merging each entry with the one 1, 2, 4, ... positions before it."""
        merge = measures[name].merge
        data_type = totals.schema[name].dataType

        def merge_at_stride(acc: Column, stride: Column) -> Column:
            return F.transform(
                acc,
                lambda value, index: merge(F.get(acc, index - stride), value).cast(
                    data_type
                ),
            )

        shifted_totals = F.array_prepend(F.col("totals")[name], F.lit(None))
        return F.aggregate(strides, shifted_totals, merge_at_stride).alias(name)

    prefix_arrays = sorted_totals.select(
        "totals._range", *map(build_prefix_scan, measures)
    )
    offsets = prefix_arrays.select(
        F.explode(F.arrays_zip(*prefix_arrays.columns)).alias("_carried")
    )
    return offsets.select("_carried._range", "_carried")


def _sample_range_boundaries(keys: DataFrame) -> list[dict]:
    """Pick evenly spaced keys from a bounded sample: enough for all cores, or all shuffle partitions for large inputs.

    Each task lowers its sampling rate as it reads, and weights each key by the rows that it represents.
    A single scan thus yields both a row count estimate and the keys to draw the bounded sample from.
    """
    spark, weight = keys.sparkSession, F.col("weight")
    index_in_partition = F.monotonically_increasing_id() % 2**33
    weighted = keys.withColumn(
        "weight", F.greatest(index_in_partition / _SAMPLES_PER_TASK, F.lit(1.0))
    )
    with cached(weighted.filter(F.rand(0) * weight < 1)) as candidates:
        estimated_rows = candidates.agg(sum_or_zero(weight)).first()[0]
        target_ranges = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(estimated_rows / _MIN_ROWS_PER_TASK),
        )
        range_size = estimated_rows / min(
            target_ranges,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            _MAX_RANGES,
        )
        min_weight = F.lit(range_size / _SAMPLES_PER_RANGE)
        sample = candidates.filter(F.rand(2**32) * min_weight < weight).withColumn(
            "weight", F.greatest(weight, min_weight)
        )
        sorted_sample_json = sample.agg(
            F.to_json(F.sort_array(F.collect_list(F.struct("key", "weight"))))
        ).first()[0]
    boundaries, cumulative_weight = [], 0.0
    for entry in json.loads(sorted_sample_json):
        if range_size * (len(boundaries) + 1) <= min(
            cumulative_weight, estimated_rows - range_size / 2
        ):
            boundaries.append(entry["key"])
        cumulative_weight += entry["weight"]
    return boundaries
