"""Incremental backfills of stored tables from historical nightly exports."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.catalog import build_category_lookup
from tillstream.operators.ledger import DailyRevenue, TransactionLedger
from tillstream.plans.sql import VERSION_ORDER_BY, sales, to_shop_time, to_utc
from tillstream.sources.shop import Shop
from tillstream.sources.workspace import materialize, create_scratch_folder

_CURRENT_VERSIONS_CTE = f"""
    current_versions AS (
        FROM shop_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {VERSION_ORDER_BY}) = 1
    )"""


def _split_into_loads(transactions: DataFrame, load_count: int) -> list[DataFrame]:
    """Split transactions into batches covering equal-length ``exported_at`` intervals, oldest first."""
    exported_at = F.col("exported_at")
    min_ts, max_ts = transactions.agg(
        *(F.zeroifnull(F.unix_micros(agg_fn(exported_at))) for agg_fn in (F.min, F.max))
    ).first()
    bounds = (
        F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // load_count))
        for i in range(load_count + 1)
    )
    return [
        transactions.filter((exported_at >= start) & (exported_at < end))
        for start, end in pairwise(bounds)
    ]


def transactions_merge(
    spark: SparkSession, data_dir: str, load_count: int = 3
) -> DataFrame:
    """Upsert the exports into a stored table in batches and return the current version of each transaction."""
    ledger = TransactionLedger(spark, create_scratch_folder(spark, "ledger"))
    for batch in _split_into_loads(Shop(spark, data_dir).transactions, load_count):
        ledger.merge(batch)
    return ledger.read().select(
        "transaction_id",
        "exported_at",
        "created_at",
        "customer_id",
        "product_metadata",
        "total_amount",
    )


TRANSACTIONS_MERGE_SQL = f"""
    WITH {_CURRENT_VERSIONS_CTE}
    SELECT transaction_id, {to_utc("exported_at")} AS exported_at, {to_utc("created_at")} AS created_at, customer_id,
           product_metadata, total_amount
    FROM current_versions
"""


def daily_revenue_refresh(
    spark: SparkSession, data_dir: str, load_count: int = 3
) -> DataFrame:
    """Build the daily category revenue table incrementally, refreshing only the dates affected by each batch."""
    shop = Shop(spark, data_dir)
    category_lookup = materialize(build_category_lookup(shop.products, shop.categories))
    ledger = TransactionLedger(spark, create_scratch_folder(spark, "ledger"))
    daily_revenue = DailyRevenue(spark, create_scratch_folder(spark, "daily-revenue"))
    for batch in _split_into_loads(shop.transactions, load_count):
        ledger.merge(batch)
        daily_revenue.refresh(ledger, category_lookup)
    return daily_revenue.read()


DAILY_REVENUE_REFRESH_SQL = f"""
    WITH {_CURRENT_VERSIONS_CTE}, {sales("current_versions")}
    SELECT {to_shop_time("created_at")}::DATE AS sales_date, cat_level1, cat_level2, count(*) AS line_count,
           sum(revenue) AS revenue
    FROM joined GROUP BY ALL
"""
