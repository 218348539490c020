"""Anomaly detection for daily department revenue against a same-weekday baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.functions.money import to_cents


def detect_daily_anomalies(
    series: DataFrame, weeks: int = 12, threshold: float = 5
) -> DataFrame:
    """Flag each day with ``weeks`` weeks of history in a gap-free daily series as spike, drop or normal.

    ``expected`` is the same-weekday median over those weeks and ``spread`` is the median absolute
    deviation (MAD), so an earlier spike doesn't mask the next. ``flag`` is null if the MAD is zero.
    Arithmetic is in cents to stay exact, so a deviation of exactly ``threshold`` MADs is normal.
    """

    def median(values: Column) -> Column:
        return let(
            F.sort_array(values),
            lambda ordered: (ordered[(weeks - 1) // 2] + ordered[weeks // 2]) / 2,
        )

    cents = F.col("cents")
    expected = F.col("expected")
    mad = F.col("spread")
    weekday_window = Window.partitionBy("cat_level1", F.weekday("sales_date")).orderBy(
        "sales_date"
    )
    flag = F.when(cents - expected > threshold * mad, "spike").when(
        expected - cents > threshold * mad, "drop"
    )
    return (
        series.withColumn("cents", F.rint(to_cents("revenue") * 100))
        .withColumn(
            "usual", F.collect_list(cents).over(weekday_window.rowsBetween(-weeks, -1))
        )
        .filter(F.size("usual") == weeks)
        .withColumn("expected", median(F.col("usual")))
        .withColumn(
            "spread", median(F.transform("usual", lambda x: F.abs(x - expected)))
        )
        .select(
            "cat_level1",
            "sales_date",
            (cents / 100).alias("revenue"),
            (expected / 100).alias("expected"),
            (mad / 100).alias("spread"),
            F.when(mad != 0, flag.otherwise("normal")).alias("flag"),
        )
    )
