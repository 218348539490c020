"""Sales aggregations by time, location and promotion code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_hour, shop_weekday
from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.text import non_empty
from tillstream.operators.baskets import with_basket_value


def sales_by_hour(items: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per weekday and hour in the shop's time zone."""
    return (
        items.filter(all_not_null("created_at"))
        .groupBy(
            shop_weekday("created_at").alias("weekday"),
            shop_hour("created_at").alias("sales_hour"),
        )
        .agg(
            F.count_distinct("transaction_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def promo_code_results(transactions: DataFrame) -> DataFrame:
    """Aggregate usage, basket value and discount per trimmed, uppercased promotion code; null means no code."""
    return (
        with_basket_value(transactions)
        .groupBy(F.upper(non_empty(F.trim("promo_code"))).alias("code"))
        .agg(
            F.count("*").alias("transaction_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("basket_value").alias("revenue"),
            F.avg("basket_value").alias("average_basket"),
            sum_or_zero("promo_amount").alias("discount"),
        )
    )


def sales_map_grid(transactions: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Aggregate deliveries, customers and revenue per grid cell, excluding invalid coordinates and the placeholder (0, 0)."""
    latitude = F.col("ship_lat")
    longitude = F.col("ship_lon")
    has_valid_coords = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return (
        with_basket_value(transactions.filter(has_valid_coords))
        .groupBy(
            F.floor(latitude * cells_per_degree).cast("int").alias("lat_cell"),
            F.floor(longitude * cells_per_degree).cast("int").alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("transaction_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("basket_value").alias("revenue"),
        )
    )
