"""Reconstruct cart contents from out-of-order click events.

A product is in a cart if its latest action is an add and the session has no later checkout. The
only state needed is the latest action per session and product, with checkouts keyed by a null
product. This is a max aggregate, so it is order-independent and supports partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.joins import join_skewed


def with_cart_action(clicks: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Add an ``action`` struct that sorts by event time, or null for clicks that don't affect a cart.

    Only adds and removes keep their ``product_id``. Only add actions have a quantity: the click's
    value if it is a positive integer of up to nine digits, otherwise 1.
    """
    event_name = F.col("event_name")
    is_product_action = event_name.isin("add_to_cart", "remove_from_cart") & (
        F.col("product_id") != ""
    )
    parsed_quantity = F.when(
        F.col("quantity").rlike(r"\A\d{1,9}\z"), F.col("quantity").try_cast("int")
    )
    action = F.struct(
        F.struct("ts", *tie_breakers).alias("moment"),
        F.when(
            event_name == "add_to_cart", F.greatest(parsed_quantity, F.lit(1))
        ).alias("quantity"),
    )
    return clicks.withColumns(
        {
            "action": F.when(is_product_action | (event_name == "checkout"), action),
            "product_id": F.when(is_product_action, F.col("product_id")),
        }
    )


def get_cart_contents(
    latest_actions: DataFrame, cart_keys: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Return the contents of each cart, given the latest ``action`` per cart and ``product_id``."""
    sort_key = F.col("action.moment")
    quantity = F.col("action.quantity")
    checkouts = latest_actions.filter(F.col("product_id").isNull()).select(
        *cart_keys, sort_key.alias("emptied")
    )
    return (
        join_skewed(
            latest_actions.filter(quantity.isNotNull()), checkouts, list(cart_keys)
        )
        .filter(F.col("emptied").isNull() | (sort_key > F.col("emptied")))
        .select(
            *cart_keys,
            "product_id",
            quantity.alias("quantity"),
            sort_key["ts"].alias("added_at")
        )
    )
