from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.build import at, basket, make_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tillstream.operators.catalog import build_category_lookup
from tillstream.operators.ledger import DailyRevenue, TransactionLedger
from tillstream.plans.exports import DAILY_REVENUE_REFRESH_SQL, TRANSACTIONS_MERGE_SQL
from tillstream.sources.shop import Shop


@pytest.fixture
def ledger(spark, tmp_path):
    return TransactionLedger(spark, str(tmp_path / "ledger"))


@pytest.fixture
def summary(spark, tmp_path):
    return DailyRevenue(spark, str(tmp_path / "summary"))


def test_handles_overlapping_out_of_order_loads_and_skipped_refreshes(
    spark, awkward_shop, ledger, summary
):
    shop = Shop(spark, awkward_shop)
    category_lookup = build_category_lookup(shop.products, shop.categories)
    batch_1, batch_2, batch_3 = (
        shop.transactions.filter(f"pmod(hash(*), 3) = {bucket}") for bucket in range(3)
    )

    ledger.merge(batch_3)
    summary.refresh(ledger, category_lookup)
    ledger.merge(batch_1.union(batch_3))
    ledger.merge(batch_2)
    summary.refresh(ledger, category_lookup)
    summary.refresh(ledger, category_lookup)

    columns = (
        "transaction_id",
        "exported_at",
        "created_at",
        "customer_id",
        "product_metadata",
        "total_amount",
    )
    assert_matches_sql(
        ledger.read().select(*columns), TRANSACTIONS_MERGE_SQL, awkward_shop
    )
    assert_matches_sql(summary.read(), DAILY_REVENUE_REFRESH_SQL, awkward_shop)


def test_correction_updates_only_affected_dates_and_is_idempotent(
    spark, ledger, summary
):
    category_lookup = build_category_lookup(
        make_df(spark, "shop_products", []), make_df(spark, "shop_categories", [])
    )

    def load_export(exported_at, *orders):
        rows = [
            (transaction_id, at(f"2024-05-0{day}"), 1, 1, basket((1, 1, price)))
            for transaction_id, day, price in orders
        ]
        ledger.merge(
            make_df(spark, "shop_transactions", rows).withColumn(
                "exported_at", F.lit(at(exported_at))
            )
        )
        summary.refresh(ledger, category_lookup)

    load_export(1, (1, 1, 10), (2, 2, 20))
    load_export(2, (1, 3, 15))
    assert_rows_equal(
        summary.table.changed_keys(after=1).select("sales_date"),
        [(date(2024, 5, 1),), (date(2024, 5, 3),)],
    )

    load_export(2, (1, 3, 15))
    assert_rows_equal(ledger.table.changed_keys(after=2), [])
    assert_rows_equal(summary.table.changed_keys(after=2), [])
    assert_rows_equal(
        summary.read(),
        [
            (date(2024, 5, 2), None, None, 1, 20.0),
            (date(2024, 5, 3), None, None, 1, 15.0),
        ],
    )
