"""Incrementally maintained tables that handle overlapping, duplicate and corrected nightly exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date
from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import CATEGORY_COLUMNS
from tillstream.operators.revenue import compute_category_totals
from tillstream.sources.keyed_table import KeyedTable

# A transaction's current version is the row that sorts highest by these columns, with nulls lowest.
_PRECEDENCE_COLUMNS = (
    "exported_at",
    "total_amount",
    "product_metadata",
    "created_at",
    "customer_id",
)


def current_versions(transactions: DataFrame, *keys: str) -> DataFrame:
    """Return ``session_id`` and the precedence columns of the latest row per ``transaction_id`` and ``keys``."""
    record = F.struct(
        *(name for name in _PRECEDENCE_COLUMNS if name not in keys), "session_id"
    )
    latest = transactions.groupBy("transaction_id", *keys).agg(
        F.max(record).alias("row")
    )
    return latest.select("transaction_id", *keys, "row.*")


class TransactionLedger:
    """Stores the current version of every transaction, regardless of load order or duplicate loads.

    Rows are stored by sales date, so reading a few days does not require a full scan. A correction
    that moves an order to another date also marks its row on the previous date as no longer current.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ("sales_date", "transaction_id"))

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return current transactions, optionally limited to the ``transaction_id`` or ``sales_date`` in ``key_filter``."""
        return self.table.read(key_filter).filter("is_current").drop("is_current")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch: insert new transactions and update existing ones if the batch has a later version."""
        record = F.struct(
            *_PRECEDENCE_COLUMNS, *sorted(set(batch.columns) - set(_PRECEDENCE_COLUMNS))
        )
        incoming = batch.groupBy("transaction_id").agg(F.max(record).alias("new"))
        version = self.table.version()
        existing = (
            self.read(batch.select("transaction_id")) if version else batch.limit(0)
        )
        upserts = incoming.join(
            existing.select("transaction_id", record.alias("old")),
            "transaction_id",
            "left",
        ).filter(F.col("old").isNull() | (F.col("new") > F.col("old")))

        def build_entry(name: str, is_current: bool) -> Column:
            sales_date = shop_date(f"{name}.created_at").alias("sales_date")
            return F.struct(
                F.col(name).alias("row"),
                sales_date,
                F.lit(is_current).alias("is_current"),
            )

        new = build_entry("new", True)
        old = build_entry("old", False)
        date_changed = F.col("old").isNotNull() & ~old["sales_date"].eqNullSafe(
            new["sales_date"]
        )
        entries = upserts.select(
            F.inline(F.when(date_changed, F.array(new, old)).otherwise(F.array(new)))
        )
        changes = entries.select("row.*", "sales_date", "is_current").hint(
            "rebalance", "sales_date"
        )
        self.table.upsert(changes.sortWithinPartitions(*self.table.keys), version + 1)


class DailyRevenue:
    """Revenue per sales date and category pair, refreshed incrementally from one :class:`TransactionLedger`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, ("sales_date", *CATEGORY_COLUMNS))

    def read(self, key_filter: DataFrame | None = None) -> DataFrame:
        """Return totals per date and category pair with line items, optionally limited to the dates in ``key_filter``."""
        return self.table.read(key_filter).filter(F.col("line_count") > 0)

    def refresh(self, ledger: TransactionLedger, category_lookup: DataFrame) -> None:
        """Recompute the dates that have changed in the ledger since the last refresh.

        The summary is committed with the ledger's version number, so if the job stops between a
        merge and its refresh, the next refresh picks up the unprocessed versions.
        """
        last_version = self.table.version()
        target_version = ledger.table.version()
        if last_version == target_version:
            return
        changed_dates = (
            ledger.table.changed_keys(after=last_version).select("sales_date")
            if last_version
            else None
        )
        totals = compute_category_totals(
            build_line_items(ledger.read(changed_dates)),
            category_lookup,
            *self.table.keys,
        ).drop("units")
        if last_version:
            # If a correction removed a category pair's last line item, its stale totals must be reset.
            reset_rows = self.read(changed_dates).withColumns(
                {"line_count": F.lit(0), "revenue": F.lit(None)}
            )
            sums = (F.sum(name).alias(name) for name in ("line_count", "revenue"))
            totals = totals.unionByName(reset_rows).groupBy(*self.table.keys).agg(*sums)
        self.table.upsert(totals, target_version)
