"""Data quality reports on orders and the product catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import quality
from tillstream.operators.baskets import build_line_items
from tillstream.plans.sql import SALES_CTE, try_parse_integer, to_utc
from tillstream.sources.shop import Shop
from tillstream.sources.workspace import create_scratch_folder


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transactions with an invalid timestamp, basket or total, and read back the quarantined rows."""
    shop = Shop(spark, data_dir)
    output_path = f"{create_scratch_folder(spark, 'validation')}/transactions"
    _, quarantined = quality.quarantine_transactions(
        shop.transactions, shop.products, output_path
    )
    return quarantined.select(
        "transaction_id", "exported_at", "product_metadata", "reason"
    )


TRANSACTION_VALIDATION_SQL = f"""
    WITH {SALES_CTE},
    strays AS (SELECT product_metadata FROM items ANTI JOIN listings USING (product_id)),
    checked AS (
        SELECT transaction_id, {to_utc("exported_at")} AS exported_at, product_metadata, CASE
            WHEN created_at IS NULL THEN 'no_time'
            WHEN coalesce(len(basket), 0) = 0 THEN 'no_items'
            WHEN list_bool_or([i.product_id IS NULL OR i.quantity IS NULL OR i.price IS NULL FOR i IN basket])
                THEN 'incomplete_item'
            WHEN list_bool_or([i.quantity < 1 OR i.price < 0 FOR i IN basket]) THEN 'bad_amount'
            WHEN product_metadata IN (FROM strays) THEN 'unknown_product'
            WHEN total_amount IS NULL OR NOT isfinite(total_amount)
              OR abs(total_amount - (basket_value - coalesce(promo_amount, 0) + coalesce(shipment_fee, 0))) > 0.005
                THEN 'wrong_total' END AS reason
        FROM orders
    )
    SELECT * FROM checked WHERE reason IS NOT NULL
"""


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and category join keys that silently inflate revenue through fan-out or leave it uncategorized."""
    shop = Shop(spark, data_dir)
    return quality.audit_keys(
        build_line_items(shop.transactions), shop.products, shop.categories
    )


DIMENSION_KEY_AUDIT_SQL = f"""
    WITH {SALES_CTE},
    numbered AS (SELECT *, {try_parse_integer("id", "HUGEINT")} AS number FROM shop_products),
    findings (problem, key_text) AS (
        SELECT 'product_id_unreadable', id FROM numbered WHERE number IS NULL
        UNION ALL
        SELECT 'product_id_repeated', number::VARCHAR FROM numbered
        WHERE number IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number) > 1
        UNION ALL
        SELECT 'category_id_repeated', category_id FROM shop_categories
        WHERE category_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY category_id) > 1
        UNION ALL
        SELECT 'category_missing', category_id FROM shop_products ANTI JOIN shop_categories USING (category_id)
        UNION ALL
        SELECT 'product_missing', product_id::VARCHAR FROM items ANTI JOIN listings USING (product_id)
    )
    SELECT problem, key_text, count(*) AS row_count FROM findings GROUP BY ALL
"""
