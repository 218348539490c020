"""A/B test analysis on live click events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.money import to_cents
from tillstream.functions.payloads import payload_field
from tillstream.operators.baskets import with_basket_value
from tillstream.operators.joins import join_skewed
from tillstream.operators.ledger import current_versions
from tillstream.operators.messages import MESSAGE_ID_COLUMNS
from tillstream.sources.workspace import materialize


def build_experiment_sessions(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each experiment session's first ``ab_group``, with ``bought`` and ``revenue`` from that event onward."""
    is_enrolled = (
        all_not_null("event_time")
        & (payload_field("session_id") != "")
        & (payload_field("ab_group") != "")
    )
    first_event = F.min(
        F.struct(
            "event_time",
            *MESSAGE_ID_COLUMNS,
            payload_field("ab_group").alias("ab_group"),
        )
    )
    sessions = materialize(
        events.filter(is_enrolled)
        .groupBy(payload_field("session_id").alias("session_id"))
        .agg(
            first_event["ab_group"].alias("ab_group"),
            first_event["event_time"].alias("started_at"),
        )
    )
    orders = current_versions(transactions).withColumn(
        "session_id", F.col("session_id").cast("string")
    )
    attributed = join_skewed(orders, sessions, "session_id", "inner").filter(
        F.col("created_at") >= F.col("started_at")
    )
    revenue = (
        with_basket_value(attributed)
        .groupBy("session_id")
        .agg(to_cents(sum_or_zero("basket_value")).alias("revenue"))
    )
    outcome = {
        "bought": F.col("revenue").isNotNull().cast("int"),
        "revenue": F.zeroifnull("revenue"),
    }
    return sessions.join(revenue, "session_id", "left").withColumns(outcome)


def compute_experiment_results(sessions: DataFrame) -> DataFrame:
    """Compute each group's conversion and mean revenue, with Welch z-scores against the control (first by name).

    A z-score is null for the control group, if either group has one session, or if both have zero variance.
    """
    group_stats = materialize(
        sessions.groupBy("ab_group").agg(
            F.count("*").alias("sessions"),
            F.sum("bought").alias("buyers"),
            F.avg("bought").alias("conversion"),
            F.avg("revenue").alias("mean_revenue"),
            (F.var_samp("bought") / F.count("*")).alias("conversion_noise"),
            (F.var_samp("revenue") / F.count("*")).alias("mean_revenue_noise"),
        )
    )
    control = group_stats.agg(F.min(F.struct(*group_stats.columns))).scalar()

    def z_score(metric: str) -> Column:
        std_err = F.sqrt(F.col(f"{metric}_noise") + control[f"{metric}_noise"])
        return F.when(
            F.col("ab_group") != control["ab_group"],
            F.try_divide(F.col(metric) - control[metric], std_err),
        )

    z_scores = {
        "conversion_z": z_score("conversion"),
        "revenue_z": z_score("mean_revenue"),
    }
    return group_stats.withColumns(z_scores).drop(
        "conversion_noise", "mean_revenue_noise"
    )
