"""Point-in-time customer features as of the start of each session.

An order version is valid once it has been both paid and exported, until a later export supersedes
it. These changes are merged with session starts into one timeline of deltas, and the features are
computed as running sums. This scales linearly, whereas a join would pair every guest session with
every guest order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR_S, shop_date
from tillstream.functions.columns import all_not_null
from tillstream.functions.money import to_cents
from tillstream.operators.baskets import with_basket_value
from tillstream.operators.joins import join_skewed
from tillstream.operators.ledger import current_versions
from tillstream.operators.ordering import with_next_value, with_preceding_aggregates
from tillstream.sources.workspace import materialize, release

_MAX_TIMESTAMP_MICROS = 2**63 - 1
# Use decimals so that retracting an order from a running sum subtracts exactly what was added.
_MONEY_TYPE = "decimal(26, 8)"
_DELTA_COLUMNS = ("orders", "spend", "recent_spend", "replaced_later")


def build_session_history(
    clicks: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    recent_hours: int = 720,
) -> DataFrame:
    """Return one row per session with the customer's prior orders, spend, age and tenure.

    Only orders exported before the session started are included, so later exports never change a row.
    """
    sessions = clicks.filter(all_not_null("session_id")).groupBy(
        F.col("session_id").alias("id")
    )
    starts = sessions.agg(
        F.min("customer_id").alias("customer_id"),
        F.unix_micros(F.min("ts")).alias("at"),
    )
    deltas = _build_order_deltas(transactions, recent_hours * HOUR_S * 1_000_000)
    events = materialize(
        starts.withColumn("step", F.lit(0)).unionByName(
            deltas, allowMissingColumns=True
        )
    )

    is_session = F.col("step") == 0
    sums = {f"{name}_so_far": F.col(name) for name in _DELTA_COLUMNS} | {
        "number": is_session.cast("int")
    }
    final_version = F.when(
        (F.col("orders") == 1) & (F.col("replaced_later") == 0),
        F.struct("customer_id", "created"),
    )
    order_by = ["customer_id", "at", "step", "id", "exported"]
    timeline = materialize(
        with_preceding_aggregates(
            events, order_by, sums, maxima={"lasting": final_version}
        )
    )
    release(events)

    last_final_order_at = F.when(
        F.col("lasting.customer_id") == F.col("customer_id"), F.col("lasting.created")
    )
    profiles = customers.groupBy("customer_id").agg(
        *(F.min(name).alias(name) for name in ("birthdate", "joined_on"))
    )
    started_at = F.timestamp_micros("at")
    snapshots = timeline.filter(is_session).join(
        _get_latest_superseded_order(timeline), "number", "left"
    )
    return join_skewed(snapshots, profiles, "customer_id").select(
        F.col("id").alias("session_id"),
        "customer_id",
        started_at.alias("started_at"),
        F.col("orders_so_far").alias("prior_orders"),
        F.timestamp_micros(F.greatest(last_final_order_at, "passing")).alias(
            "last_order_at"
        ),
        to_cents("spend_so_far").cast("double").alias("prior_spend"),
        to_cents("recent_spend_so_far").cast("double").alias("recent_spend"),
        F.datediff(shop_date(started_at), "birthdate").alias("age_days"),
        F.datediff(shop_date(started_at), "joined_on").alias("tenure_days"),
    )


def _build_order_deltas(transactions: DataFrame, recent_micros: int) -> DataFrame:
    """Emit deltas for when each order version becomes valid, leaves the recent window, and is retracted.

    Every version is eventually retracted, so the running sums return to zero before the next customer.
    """
    versions = with_basket_value(current_versions(transactions, "exported_at")).select(
        F.col("transaction_id").alias("id"),
        "customer_id",
        F.unix_micros("exported_at").alias("exported"),
        F.unix_micros("exported_at").alias("from"),
        F.unix_micros("created_at").alias("created"),
        F.col("basket_value").try_cast(_MONEY_TYPE).alias("value"),
    )
    valid_from = F.greatest("exported", "created")
    valid_to = F.coalesce("until", F.lit(_MAX_TIMESTAMP_MICROS))
    recent_until = F.greatest(
        valid_from, F.least(valid_to, F.col("created") + recent_micros)
    )

    def delta(step: int, at: Column, total_sign: int, recent_sign: int) -> Column:
        spend_deltas = (
            (sign * F.col("value")).cast(_MONEY_TYPE)
            for sign in (total_sign, recent_sign)
        )
        amounts = (
            F.lit(total_sign),
            *spend_deltas,
            total_sign * F.col("until").isNotNull().cast("int"),
        )
        fields = (
            amount.alias(name)
            for amount, name in zip(amounts, _DELTA_COLUMNS, strict=True)
        )
        return F.struct(F.lit(step).alias("step"), at.alias("at"), *fields)

    deltas = F.array(
        delta(1, valid_from, 1, 1),
        delta(2, recent_until, 0, -1),
        delta(3, valid_to, -1, 0),
    )
    return (
        with_next_value(materialize(versions), "id", ["exported"], "from", "until")
        .filter(all_not_null("customer_id", "created") & (valid_from < valid_to))
        .select("id", "customer_id", "exported", "created", F.inline(deltas))
    )


def _get_latest_superseded_order(timeline: DataFrame) -> DataFrame:
    """Return the latest order time per session ``number`` among versions valid at its start but later superseded.

    Unlike a sum, a running maximum does not support retraction. Each version spans a range of session
    numbers, which is fully covered by aligned blocks of size 1, 2, 4, ... at both ends (dyadic intervals).
    Each session looks up the one block of each size that contains it.
    """
    superseded = timeline.filter(F.col("replaced_later") != 0).groupBy(
        "id", "exported", "created"
    )
    ranges = superseded.agg(
        F.min("number").alias("low"), F.max("number").alias("high")
    ).filter("low < high")
    max_length = ranges.agg(F.max(F.col("high") - F.col("low"))).first()[0] or 1
    levels = F.explode(F.lit(list(range(max_length.bit_length()))))

    def block_index(number: Column) -> Column:
        return F.call_function("shiftright", number, F.col("level"))

    first_block = block_index(F.col("low") - 1) + 1
    last_block = block_index(F.col("high")) - 1
    boundary_blocks = F.explode(F.array(first_block, last_block))
    blocks = (
        ranges.withColumn("level", levels)
        .filter(first_block <= last_block)
        .withColumn("block", boundary_blocks)
    )
    latest = blocks.groupBy("block", "level").agg(F.max("created").alias("created"))
    covered_sessions = timeline.filter(
        (F.col("step") == 0) & (F.col("replaced_later_so_far") > 0)
    ).select("number")
    lookups = covered_sessions.withColumn("level", levels).withColumn(
        "block", block_index(F.col("number"))
    )
    return (
        join_skewed(lookups, latest, ["block", "level"])
        .groupBy("number")
        .agg(F.max("created").alias("passing"))
    )
