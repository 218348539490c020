"""Feature drift between live clicks and the baseline click file used to train the models."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date
from tillstream.functions.columns import (
    all_not_null,
    let,
    optimization_barrier,
    integer_divide,
    sum_or_zero,
)
from tillstream.functions.payloads import payload_field
from tillstream.functions.text import as_number
from tillstream.operators.joins import join_skewed
from tillstream.operators.ordering import with_preceding_aggregates
from tillstream.sources.workspace import materialize

TEXT_FEATURES = ("event_name", "traffic_source", "quantity")
NUMERIC_FEATURE = "dwell_min"

_DAILY_FEATURE_KEYS = ("live_date", "feature")


def compute_click_drift(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Compute ``drift``, the population stability index (PSI) of the parsed events, per shop date and feature.

    Text features get one bin per value, and numbers are binned by baseline deciles. Missing and
    unparseable values share one bin. Counts are smoothed by adding 0.5 so that no bin is empty.
    ``drift`` is null if the baseline ``clicks`` is empty.
    """
    bin_edges = _compute_deciles(clicks)
    features = (*TEXT_FEATURES, NUMERIC_FEATURE)
    live_rows = events.filter(all_not_null("json")).select(
        shop_date("timestamp").alias("live_date"),
        *(payload_field(name).alias(name) for name in features)
    )
    baseline = materialize(
        _count_by_bin(clicks, bin_edges).withColumnRenamed("count", "past")
    )
    live = _count_by_bin(live_rows, bin_edges, "live_date").withColumnRenamed(
        "count", "live"
    )
    live = materialize(
        join_skewed(live, baseline, ["bin", "feature"]).fillna({"past": 0})
    )

    baseline_totals = baseline.groupBy("feature").agg(
        F.sum("past").alias("clicks"), F.count("*").alias("past_bins")
    )
    daily_totals = materialize(
        live.groupBy(*_DAILY_FEATURE_KEYS)
        .agg(
            F.sum("live").alias("messages"),
            F.count_if(F.col("past") == 0).alias("new_bins"),
        )
        .join(baseline_totals, "feature", "left")
        .select(
            *_DAILY_FEATURE_KEYS,
            "messages",
            "clicks",
            (F.col("new_bins") + F.zeroifnull("past_bins")).alias("bins")
        )
    )

    def psi_term(live_count: Column) -> Column:
        actual = (live_count + 0.5) / (F.col("messages") + 0.5 * F.col("bins"))
        expected = (F.col("past") + 0.5) / (F.col("clicks") + 0.5 * F.col("bins"))
        return (actual - expected) * F.log(actual / expected)

    # To avoid a row per baseline bin per day, assume every live count is zero and group bins with
    # equal baseline counts, then correct for the bins observed that day.
    empty_bins = (
        baseline.groupBy("feature", "past").count().join(daily_totals, "feature")
    )
    live_bins = join_skewed(live, daily_totals, list(_DAILY_FEATURE_KEYS))
    correction = psi_term(F.col("live")) - F.when(
        F.col("past") > 0, psi_term(F.lit(0))
    ).otherwise(0)
    keys = (*_DAILY_FEATURE_KEYS, "messages", "bins")
    terms = empty_bins.select(
        *keys, (F.col("count") * psi_term(F.lit(0))).alias("term")
    ).union(live_bins.select(*keys, correction))
    return terms.groupBy(*keys).agg(F.sum("term").alias("drift"))


def _parse_finite_number() -> Column:
    return let(
        as_number(F.col("text")),
        lambda number: F.when(F.abs(number) < math.inf, number),
    )


def _compute_deciles(clicks: DataFrame) -> list[float]:
    """Compute the nine exact deciles from cumulative value counts, or an empty list if no value is numeric."""
    parsed = (
        clicks.groupBy(F.col(NUMERIC_FEATURE).alias("text"))
        .count()
        .withColumn("number", optimization_barrier(_parse_finite_number()))
    )
    histogram = materialize(
        parsed.dropna().groupBy("number").agg(F.sum("count").alias("count"))
    )
    total = histogram.agg(sum_or_zero("count")).first()[0]
    ranks = F.transform(
        F.sequence(F.lit(1), F.lit(9)),
        lambda decile: integer_divide(decile.cast("long") * total + 9, 10),
    )
    ranked = with_preceding_aggregates(
        histogram, ["number"], sums={"before": F.col("count")}
    ).withColumn("rank", F.explode(ranks))
    deciles = ranked.filter(
        (F.col("rank") - F.col("before")).between(1, F.col("count"))
    )
    return [row["number"] for row in deciles.collect()]


def _count_by_bin(df: DataFrame, bin_edges: list[float], *keys: str) -> DataFrame:
    """Count rows per key, feature and bin. Raw strings are aggregated first to avoid parsing duplicates."""
    pairs = (
        part
        for name in (*TEXT_FEATURES, NUMERIC_FEATURE)
        for part in (F.lit(name), F.col(name))
    )
    values = df.select(*keys, F.explode(F.create_map(*pairs)).alias("feature", "text"))
    bin_index = let(
        _parse_finite_number(),
        lambda x: sum((x > edge).cast("int") for edge in [*bin_edges, math.inf]),
    )
    bin_name = F.when(
        F.col("feature") == NUMERIC_FEATURE, bin_index.cast("string")
    ).otherwise(F.col("text"))
    value_counts = (
        values.groupBy(*values.columns)
        .count()
        .withColumn("bin", F.coalesce(bin_name, F.lit("")))
    )
    return value_counts.groupBy(*keys, "feature", "bin").agg(
        F.sum("count").alias("count")
    )
