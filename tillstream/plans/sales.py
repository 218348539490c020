"""Sales reports by time, promotion and location."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sales
from tillstream.operators.baskets import build_line_items
from tillstream.plans.sql import SALES_CTE, to_shop_time
from tillstream.sources.shop import Shop


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by weekday and hour in the shop's time zone."""
    return sales.sales_by_hour(build_line_items(Shop(spark, data_dir).transactions))


SALES_BY_HOUR_SQL = f"""
    WITH {SALES_CTE}
    SELECT isodow({to_shop_time("created_at")})::INTEGER AS weekday,
           hour({to_shop_time("created_at")})::INTEGER AS sales_hour,
           count(DISTINCT transaction_id) AS order_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
    FROM items WHERE created_at IS NOT NULL GROUP BY ALL
"""


def promo_code_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, basket value and total discount for each promo code."""
    return sales.promo_code_results(Shop(spark, data_dir).transactions)


PROMO_CODE_RESULTS_SQL = f"""
    WITH {SALES_CTE}
    SELECT nullif(upper(trim(promo_code, ' ')), '') AS code, count(*) AS transaction_rows,
           count(DISTINCT customer_id) AS customers, sum(basket_value) AS revenue,
           avg(basket_value) AS average_basket, sum(coalesce(promo_amount, 0)) AS discount
    FROM orders GROUP BY ALL
"""


def sales_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries and revenue into 0.25-degree grid cells for map display."""
    return sales.sales_map_grid(Shop(spark, data_dir).transactions)


SALES_MAP_GRID_SQL = f"""
    WITH {SALES_CTE}
    SELECT floor(4 * ship_lat)::INTEGER AS lat_cell, floor(4 * ship_lon)::INTEGER AS lon_cell,
           count(*) AS transaction_rows, count(DISTINCT customer_id) AS customers, sum(basket_value) AS revenue
    FROM orders WHERE abs(ship_lat) <= 90 AND abs(ship_lon) <= 180 AND NOT (ship_lat = 0 AND ship_lon = 0) GROUP BY ALL
"""
