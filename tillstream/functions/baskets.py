"""Column expressions for shopping baskets, stored in transactions as JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.text import STRICT_JSON_OPTIONS

# Schema of the JSON in a transaction's product_metadata column.
BASKET_SCHEMA = "array<struct<product_id: int, quantity: int, item_price: double>>"


def parse_basket(text: Column | str = "product_metadata") -> Column:
    """Parse basket JSON into an array of items, or null if it is missing, malformed or truncated.

    Single quotes are accepted, and a single object is parsed as a one-item array. A missing or
    mistyped field becomes null without invalidating its item or basket.
    """
    return F.from_json(text, BASKET_SCHEMA, STRICT_JSON_OPTIONS)


def item_revenue(item: Column) -> Column:
    """Return price times quantity, or null if either is null."""
    return item["item_price"] * item["quantity"]


def is_incomplete(item: Column) -> Column:
    """Return whether the item's product ID, quantity or price is null."""
    return (
        item["product_id"].isNull()
        | item["quantity"].isNull()
        | item["item_price"].isNull()
    )


def basket_value(basket: Column) -> Column:
    """Sum the non-null item revenues without exploding the array; return null if there are none."""

    def add_item_revenue(acc: Column, item: Column) -> Column:
        revenue = item_revenue(item)
        return F.coalesce(acc + revenue, acc, revenue)

    return F.aggregate(basket, F.lit(None).cast("double"), add_item_revenue)
