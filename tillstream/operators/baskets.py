"""Parse transaction baskets into line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.baskets import (
    basket_value,
    is_incomplete,
    item_revenue,
    parse_basket,
)


def explode_baskets(transactions: DataFrame) -> DataFrame:
    """Explode baskets into one ``product`` struct per row, dropping malformed and empty baskets."""
    return transactions.withColumn("product", F.explode(parse_basket()))


def build_line_items(transactions: DataFrame) -> DataFrame:
    """Explode transactions into line items, adding ``product_id``, ``quantity``, ``price`` and ``revenue``."""
    item = F.col("product")
    fields = {
        "product_id": item["product_id"],
        "quantity": item["quantity"],
        "price": item["item_price"],
        "revenue": item_revenue(item),
    }
    return explode_baskets(transactions).withColumns(fields)


def with_basket_value(transactions: DataFrame) -> DataFrame:
    """Add ``basket_value``, the total revenue of the row's items, or null if no item has a revenue value."""
    return transactions.withColumn("basket_value", basket_value(parse_basket()))


def get_basket_parse_status(transactions: DataFrame) -> DataFrame:
    """Return the basket parse status, item count and incomplete item count for each transaction row."""
    basket = F.col("basket")
    status = (
        F.when(F.array_size(basket) > 0, "parsed")
        .when(basket.isNotNull(), "empty")
        .when(F.col("product_metadata").rlike(r"\S"), "malformed")
        .otherwise("missing")
    )
    return transactions.withColumn("basket", parse_basket()).select(
        "transaction_id",
        status.alias("status"),
        F.array_size(basket).alias("item_count"),
        F.array_size(F.filter(basket, is_incomplete)).alias("incomplete_items"),
    )
