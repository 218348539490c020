"""Stream-stream join of checkout clicks and payments.

A stream-stream outer join has to drop late rows before it can emit a checkout as unpaid.
Instead, every checkout is written once as unpaid, and again for each payment that an inner join
matches to it, however late. The reader returns the unpaid row only if there is no paid row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.columns import all_not_null
from tillstream.functions.payloads import payload_field, payload_may_contain
from tillstream.operators.messages import MESSAGE_ID_COLUMNS, parse_events
from tillstream.sources.topics import Topic
from tillstream.streaming.lateness import MaxLateness, apply_watermark
from tillstream.streaming.sinks import Sink

_SLOTS_PER_PERIOD = 20
_CHECKOUT_MATCH_SCHEMA = (
    "partition int, offset bigint, session_id string, checkout_at timestamp, "
    "transaction_id bigint, created_at timestamp"
)


def start_checkout_matches(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    transactions: DataFrame,
    wait_minutes: int = 15,
    max_lateness: MaxLateness = None,
    salts: int = 8,
    slots_per_wait: int = 5,
) -> StreamingQuery:
    """Join each checkout to its session's payments in the next ``wait_minutes``, from a transaction stream.

    The join key includes a time slot, so only a checkout's first and last slot can contain non-matching
    payments. It is also salted to reduce skew: a hot session's checkouts are spread over ``salts`` tasks,
    and payments are replicated to each salt in use, or to all salts if ``max_lateness`` is set. Resuming from
    a checkpoint requires the same numeric arguments, and ``max_lateness`` cannot be added or removed.
    """

    def time_slot(timestamp_col: str) -> Column:
        return F.floor(
            F.unix_seconds(timestamp_col) * slots_per_wait / (wait_minutes * 60)
        )

    events = parse_events(topic.stream(spark).filter(payload_may_contain("checkout")))
    is_checkout = (
        all_not_null("event_time")
        & (payload_field("event_name") == "checkout")
        & (payload_field("session_id") != "")
    )
    checkouts = apply_watermark(events.filter(is_checkout), max_lateness).select(
        *MESSAGE_ID_COLUMNS,
        payload_field("session_id").alias("session_id"),
        F.col("event_time").alias("checkout_at")
    )
    valid_transactions = transactions.filter(all_not_null("session_id", "created_at"))
    payments = apply_watermark(
        valid_transactions, max_lateness, "created_at", "exported_at"
    ).select(
        F.col("session_id").cast("string"),
        time_slot("created_at").alias("slot"),
        "transaction_id",
        "created_at",
    )
    deadline = F.col("checkout_at") + F.make_dt_interval(mins=F.lit(wait_minutes))
    slots = F.explode(
        F.sequence(time_slot("checkout_at"), time_slot("checkout_at") + slots_per_wait)
    )
    salted_checkouts = checkouts.select(
        "*",
        slots.alias("slot"),
        F.pmod(F.hash(*MESSAGE_ID_COLUMNS), F.lit(salts)).alias("salt"),
    )
    if max_lateness:
        # Looking up the active salts would delay the watermark of the join below and loosen the lateness limit.
        salted_payments = payments.withColumn(
            "salt", F.explode(F.lit(list(range(salts))))
        )
    else:
        salted_payments = _replicate_by_active_salt(payments, salted_checkouts)
    paid = (
        salted_checkouts.join(salted_payments, ["session_id", "slot", "salt"])
        .filter(F.col("created_at").between(F.col("checkout_at"), deadline))
        .drop("slot", "salt")
    )
    return sink.append(checkouts.unionByName(paid, allowMissingColumns=True))


def _replicate_by_active_salt(
    payments: DataFrame, salted_checkouts: DataFrame
) -> DataFrame:
    """Replicate each payment once per ``salt`` used by checkouts in the same session and time period.

    Every copy costs a state store write, and most sessions use at most one salt. If a checkout arrives
    later with a new salt, its copies are emitted then. Bucketing by period keeps a busy session from becoming a hot key.
    """
    # A hash is never null, so an empty batch cannot change the state schema. A collision only adds a redundant copy.
    session_period = F.xxhash64(
        "session_id", F.floor(F.col("slot") / _SLOTS_PER_PERIOD)
    ).alias("session_period")
    active_salts = salted_checkouts.select(session_period, "salt").distinct()
    return (
        payments.select("*", session_period)
        .join(active_salts, "session_period")
        .drop("session_period")
    )


def read_checkout_matches(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per checkout-payment match so far, plus one with null payment columns per unpaid checkout."""
    output_df = spark.read.schema(_CHECKOUT_MATCH_SCHEMA).parquet(output)
    paid = output_df.filter(all_not_null("created_at"))
    checkouts = output_df.filter(F.col("created_at").isNull())
    return paid.unionByName(
        checkouts.join(
            paid.select(*MESSAGE_ID_COLUMNS).distinct(),
            list(MESSAGE_ID_COLUMNS),
            "left_anti",
        )
    )
