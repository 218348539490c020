"""Optional watermarking, which bounds state at the cost of dropping very late rows. By default, all rows are kept."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class LatenessBounds:
    """Limits on how far an event time may be ``behind`` the latest event or ``ahead`` of its ingestion time.

    One clock running far ahead would advance the watermark and make all other rows late.
    ``ahead=None`` disables this clock skew check.
    """

    behind: str
    ahead: str | None = "1 hour"


# An interval string such as "3 days" is shorthand for LatenessBounds("3 days"); None means no limit.
MaxLateness = LatenessBounds | str | None


def apply_watermark(
    df: DataFrame,
    max_lateness: MaxLateness,
    event_time_col: str = "event_time",
    ingest_time_col: str = "timestamp",
) -> DataFrame:
    """Apply a watermark so Spark can evict old state and drop late rows. See :func:`count_dropped_rows` for counts."""
    if not max_lateness:
        return df
    bounds = (
        LatenessBounds(max_lateness) if isinstance(max_lateness, str) else max_lateness
    )
    if bounds.ahead:
        df = set_aside(
            df,
            F.col(event_time_col) > F.col(ingest_time_col) + interval(bounds.ahead),
            f"{event_time_col}_ahead",
        )
    return df.withWatermark(event_time_col, bounds.behind)


def interval(duration: str) -> Column:
    """Convert a watermark-style duration string to an interval column."""
    return F.lit(duration).cast("interval")


def set_aside(df: DataFrame, is_invalid: Column, reason: str) -> DataFrame:
    """Drop invalid rows from a stream and report their count as an observed metric named ``reason``."""
    observed_df = df.observe(reason, F.count_if(is_invalid).alias("set_aside"))
    return observed_df.filter(~F.coalesce(is_invalid, F.lit(False)))


def count_dropped_rows(query: StreamingQuery) -> Counter[str]:
    """Count rows dropped in recent micro-batches, by reason. ``late`` counts rows after any partial aggregation."""
    counts: Counter[str] = Counter()
    for progress in query.recentProgress:
        counts.update(
            {
                reason: row.asDict().get("set_aside", 0)
                for reason, row in progress.observedMetrics.items()
            }
        )
        counts["late"] += sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
    return +counts
