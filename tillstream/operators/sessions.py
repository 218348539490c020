"""Session-level clickstream analytics: features, conversion and attribution.

Click data can be heavily skewed toward a crawler's session or the guest account, so these operators
never collect a session into a list or a window partition. They use aggregates that support map-side
partial aggregation, or order rows with :mod:`tillstream.operators.ordering`.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR_S
from tillstream.functions.columns import (
    all_not_null,
    optimization_barrier,
    integer_divide,
    sum_or_zero,
)
from tillstream.functions.text import as_plain_decimal, search_term
from tillstream.operators.baskets import with_basket_value
from tillstream.operators.catalog import (
    CATEGORY_COLUMNS,
    join_category_lookup,
    build_category_lookup,
)
from tillstream.operators.joins import join_skewed
from tillstream.operators.ordering import with_next_value, with_preceding_aggregates
from tillstream.sources.workspace import materialize

# Sort clicks by event time, breaking ties by arrival order.
CLICK_SORT_COLUMNS = ("ts", "row_no")


def filter_by_event_name(clicks: DataFrame, *event_names: str) -> DataFrame:
    """Return the clicks whose ``event_name`` exactly matches one of the given names."""
    return clicks.filter(F.col("event_name").isin(*event_names))


def with_purchased(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``purchased``: whether any transaction matches the row's ``session_id`` (numeric or a plain decimal string)."""
    session_id = F.col("session_id").cast(df.schema["session_id"].dataType)
    converted_sessions = (
        transactions.select(session_id).distinct().withColumn("purchased", F.lit(True))
    )
    return join_skewed(df, converted_sessions, "session_id").fillna(
        {"purchased": False}
    )


def session_features(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per session with its customer, traffic source, timing, activity counts and purchase flag."""
    event_by_column = {
        "views": "view_item",
        "searches": "search",
        "cart_adds": "add_to_cart",
        "promos": "add_promo",
    }
    elapsed_micros = F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))
    sessions = (
        clicks.filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min_by(
                "traffic_source", F.struct(F.col("ts").isNull(), *CLICK_SORT_COLUMNS)
            ).alias("traffic_source"),
            F.min("ts").alias("started_at"),
            integer_divide(elapsed_micros, 1000).alias("duration_ms"),
            F.count("*").alias("click_count"),
            *(
                F.count_if(F.col("event_name") == event).alias(name)
                for name, event in event_by_column.items()
            ),
            F.count_distinct("product_id").alias("products"),
        )
    )
    return with_purchased(sessions, transactions)


def conversion_funnel(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the sessions that reach view, cart, checkout and payment in order, by first-touch traffic source."""
    valid_clicks = clicks.filter(all_not_null("session_id", "ts"))
    sessions = valid_clicks.groupBy("session_id").agg(
        F.min_by("traffic_source", F.struct(*CLICK_SORT_COLUMNS)).alias(
            "traffic_source"
        ),
        F.min(F.when(F.col("event_name") == "view_item", F.col("ts"))).alias(
            "reached_at"
        ),
    )
    carted = _advance_funnel_stage(
        sessions, filter_by_event_name(valid_clicks, "add_to_cart")
    )
    checked_out = _advance_funnel_stage(
        carted, filter_by_event_name(valid_clicks, "checkout")
    )
    paid = _advance_funnel_stage(
        checked_out, transactions.withColumn("ts", F.col("created_at"))
    )

    stages = {
        "viewed": sessions,
        "carted": carted,
        "checked_out": checked_out,
        "paid": paid,
    }
    session_stages = reduce(
        DataFrame.union,
        (df.withColumn("stage", F.lit(name)) for name, df in stages.items()),
    )
    return session_stages.groupBy("traffic_source").agg(
        F.count_if(F.col("stage") == "viewed").alias("sessions"),
        *(
            F.count(F.when(F.col("stage") == name, F.col("reached_at"))).alias(name)
            for name in stages
        ),
    )


def _advance_funnel_stage(sessions: DataFrame, stage_events: DataFrame) -> DataFrame:
    """Keep sessions with a stage event at or after ``reached_at``, updating it to the earliest such event's time."""
    return (
        join_skewed(
            stage_events.select("session_id", "ts"), sessions, "session_id", "inner"
        )
        .filter(F.col("ts") >= F.col("reached_at"))
        .groupBy("session_id", "traffic_source")
        .agg(F.min("ts").alias("reached_at"))
    )


def last_touch_attribution(
    clicks: DataFrame, transactions: DataFrame, lookback_hours: int = 168
) -> DataFrame:
    """Attribute transaction rows and revenue to the source of the customer's last non-direct click before the sale.

    Clicks and sales are unioned into one timeline per customer, and the latest click is forward-filled.
    This scales linearly, whereas a join would pair every guest order with every guest click.
    """
    touches = clicks.filter(
        all_not_null("customer_id", "ts") & (F.col("traffic_source") != "direct")
    ).select(
        "customer_id",
        F.unix_micros("ts").alias("at"),
        F.lit(0).alias("is_sale"),
        "row_no",
        "traffic_source",
    )
    sales = materialize(
        with_basket_value(transactions)
        .groupBy("customer_id", F.unix_micros("created_at").alias("at"))
        .agg(
            F.count("*").alias("transaction_rows"),
            sum_or_zero("basket_value").alias("revenue"),
        )
    ).withColumn("is_sale", F.lit(1))
    touch = F.when(
        F.col("is_sale") == 0, F.struct("customer_id", "at", "row_no", "traffic_source")
    )
    timeline = with_preceding_aggregates(
        touches.unionByName(sales, allowMissingColumns=True),
        order_by=["customer_id", "at", "is_sale", "row_no"],
        maxima={"touch": touch},
    )
    in_lookback = F.col("at") - F.col("touch.at") <= lookback_hours * HOUR_S * 1_000_000
    attributed_source = F.when(
        (F.col("touch.customer_id") == F.col("customer_id")) & in_lookback,
        F.col("touch.traffic_source"),
    )
    return (
        timeline.filter(F.col("is_sale") == 1)
        .groupBy(attributed_source.alias("traffic_source"))
        .agg(
            F.sum("transaction_rows").alias("transaction_rows"),
            F.sum("revenue").alias("revenue"),
        )
    )


def abandoned_carts(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return sessions with no transaction where at least one product's latest cart event is ``add_to_cart``."""
    carts = (
        filter_by_event_name(clicks, "add_to_cart", "remove_from_cart")
        .filter(all_not_null("session_id", "product_id", "ts"))
        .groupBy("session_id", "product_id")
        .agg(
            F.max(F.struct(*CLICK_SORT_COLUMNS, "event_name", "customer_id")).alias(
                "last"
            )
        )
        .filter(F.col("last.event_name") == "add_to_cart")
        .groupBy("session_id")
        .agg(
            F.min("last.customer_id").alias("customer_id"),
            F.count("*").alias("products_left"),
            F.max("last.ts").alias("last_added_at"),
        )
    )
    return carts.join(
        transactions.select("session_id").distinct(), "session_id", "left_anti"
    )


def category_conversion(
    clicks: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the same-session view-to-purchase conversion rate of products per category pair.

    Product IDs in the clicks and the catalog may be integers of any width.
    """
    category_lookup = build_category_lookup(products, categories, as_plain_decimal)
    views = filter_by_event_name(clicks, "view_item").select(
        "session_id",
        as_plain_decimal(F.col("product_id")).alias("product_id"),
        F.lit(True).alias("is_view"),
    )
    purchases = items.select(
        "session_id", F.col("product_id").cast("string"), F.lit(False).alias("is_view")
    )
    product_counts = (
        views.union(purchases)
        .filter(all_not_null("session_id", "product_id"))
        .groupBy("session_id", "product_id")
        .agg(
            F.bool_or("is_view").alias("viewed"),
            F.bool_or(~F.col("is_view")).alias("bought"),
        )
        .filter("viewed")
        .groupBy("product_id")
        .agg(F.count("*").alias("viewed"), F.count_if("bought").alias("bought"))
    )
    return (
        join_category_lookup(product_counts, category_lookup)
        .groupBy(*CATEGORY_COLUMNS)
        .agg(F.sum("viewed").alias("viewed"), F.sum("bought").alias("bought"))
        .withColumn("conversion", F.col("bought") / F.col("viewed"))
    )


def count_transitions(clicks: DataFrame, column: str) -> DataFrame:
    """Count transitions between consecutive values of a column (``source`` to ``target``) within sessions.

    The count is returned as ``weight``. A session's last click has a null ``target``.
    """
    valid_clicks = clicks.filter(all_not_null("session_id", "ts", column)).select(
        "session_id", *CLICK_SORT_COLUMNS, column
    )
    transitions = with_next_value(
        valid_clicks, "session_id", CLICK_SORT_COLUMNS, column, "target"
    )
    return transitions.groupBy(F.col(column).alias("source"), "target").agg(
        F.count("*").alias("weight")
    )


def event_transitions(clicks: DataFrame) -> DataFrame:
    """Compute event transition counts and probabilities; a null ``to_event`` marks the end of a session."""
    transition_counts = count_transitions(clicks, "event_name").toDF(
        "from_event", "to_event", "transitions"
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_event"))
    return transition_counts.withColumn(
        "probability", F.col("transitions") / total_outgoing
    )


def top_search_terms(
    clicks: DataFrame, transactions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most frequent search terms with their counts of searches, sessions and converted sessions."""
    session_searches = (
        filter_by_event_name(clicks, "search")
        .select(
            optimization_barrier(search_term(F.col("search_text"))).alias("term"),
            "session_id",
        )
        .filter(all_not_null("term"))
        .groupBy("term", "session_id")
        .agg(F.count("*").alias("searches"))
    )
    return (
        with_purchased(session_searches, transactions)
        .groupBy("term")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("session_id").alias("sessions"),
            F.count_if("purchased").alias("buying_sessions"),
        )
        .orderBy(F.desc("searches"), "term")
        .limit(top_n)
    )
