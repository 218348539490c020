"""Data quality checks that keep invalid orders and catalog keys from distorting the reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.baskets import basket_value, is_incomplete, parse_basket
from tillstream.functions.columns import all_not_null
from tillstream.functions.text import as_plain_decimal
from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import extract_product_keys
from tillstream.operators.joins import join_skewed
from tillstream.sources.workspace import materialize

_AMOUNT_TOLERANCE = 0.005


def with_rejection_reason(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reason``, the first check that a transaction row fails; null if it passes them all."""
    # Rows have no unique key, so the product check uses a hash of the basket as its join key.
    # Materializing the few failures gives Spark accurate size statistics, which avoids shuffling the wide rows.
    keyed = transactions.withColumn("_digest", F.unhex(F.sha2("product_metadata", 256)))
    items = build_line_items(keyed).select("_digest", "product_id")
    unmatched_items = join_skewed(
        items,
        extract_product_keys(products).select("product_id").distinct(),
        "product_id",
        "left_anti",
    )
    flagged_baskets = materialize(
        unmatched_items.select("_digest", F.lit(True).alias("_has_stray")).distinct()
    )

    basket = F.col("_basket")
    expected_total = (
        basket_value(basket)
        - F.zeroifnull("promo_amount")
        + F.zeroifnull("shipment_fee")
    )
    total_matches = F.abs(F.col("total_amount") - expected_total) <= _AMOUNT_TOLERANCE
    reason = (
        F.when(F.col("created_at").isNull(), "no_time")
        .when(F.zeroifnull(F.array_size(basket)) == 0, "no_items")
        .when(F.exists(basket, is_incomplete), "incomplete_item")
        .when(
            F.exists(
                basket, lambda item: (item["quantity"] < 1) | (item["item_price"] < 0)
            ),
            "bad_amount",
        )
        .when(F.col("_has_stray"), "unknown_product")
        .when(~total_matches.eqNullSafe(True), "wrong_total")
    )
    checked = join_skewed(keyed, flagged_baskets, "_digest").withColumn(
        "_basket", parse_basket()
    )
    return checked.withColumn("reason", reason).drop("_digest", "_has_stray", "_basket")


def quarantine_transactions(
    transactions: DataFrame, products: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the accepted rows and the quarantined rows with their rejection reason, and return both tables.

    They are the partitions ``verdict=accepted`` and ``verdict=quarantined`` of ``output_path``, which
    must not exist yet. A single job writes both, so every row ends up in exactly one.
    """
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    checked = with_rejection_reason(transactions, products).withColumn(
        "verdict", status
    )
    checked.write.partitionBy("verdict").parquet(output_path)

    written = transactions.sparkSession.read.schema(checked.schema).parquet(output_path)
    accepted = written.filter(F.col("verdict") == "accepted").drop("verdict", "reason")
    return accepted, written.filter(F.col("verdict") == "quarantined").drop("verdict")


def audit_keys(
    items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Report duplicate, unparseable and unmatched catalog keys, which inflate revenue or leave it uncategorized.

    Returns one row per ``problem`` and ``key_text``, with the affected ``row_count``. Keys are
    aggregated before they are joined, so every join key is unique.
    """
    parsed_id = as_plain_decimal(F.col("id"))
    product_ids = _count_keys(products, parsed_id)
    category_ids = _count_keys(categories, F.col("category_id"))
    is_duplicate = all_not_null("key_text") & (F.col("row_count") > 1)
    problems = {
        "product_id_unreadable": _count_keys(
            products.filter(parsed_id.isNull()), F.col("id")
        ),
        "product_id_repeated": product_ids.filter(is_duplicate),
        "category_id_repeated": category_ids.filter(is_duplicate),
        "category_missing": _count_keys(products, F.col("category_id")).join(
            category_ids, "key_text", "left_anti"
        ),
        "product_missing": _count_keys(items, F.col("product_id")).join(
            product_ids, "key_text", "left_anti"
        ),
    }
    return reduce(
        DataFrame.union,
        (
            keys.select(F.lit(name).alias("problem"), "*")
            for name, keys in problems.items()
        ),
    )


def _count_keys(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.cast("string").alias("key_text")).agg(
        F.count("*").alias("row_count")
    )
