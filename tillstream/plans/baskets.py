"""Queries for each stage of the basket pipeline, from raw JSON to categorised line items."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import baskets, catalog
from tillstream.plans.sql import SALES_CTE, try_parse_integer, to_utc
from tillstream.sources.shop import Shop


def basket_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's basket parse status, item count and incomplete item count."""
    return baskets.get_basket_parse_status(Shop(spark, data_dir).transactions)


BASKET_PARSE_SQL = rf"""
    WITH {SALES_CTE}
    SELECT transaction_id,
           CASE WHEN regexp_full_match(coalesce(product_metadata, ''), '\s*') THEN 'missing'
                WHEN basket IS NULL THEN 'malformed' WHEN len(basket) = 0 THEN 'empty' ELSE 'parsed' END AS status,
           len(basket)::INTEGER AS item_count,
           len([1 FOR i IN basket IF i.product_id IS NULL OR i.quantity IS NULL OR i.price IS NULL])::INTEGER
               AS incomplete_items
    FROM orders
"""


def basket_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode baskets into one row per element, keeping the source field names."""
    return baskets.explode_baskets(Shop(spark, data_dir).transactions).select(
        "transaction_id", "product.*"
    )


BASKET_EXPLODE_SQL = f"WITH {SALES_CTE} SELECT transaction_id, product_id, quantity, price AS item_price FROM items"


def item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product, quantity and price of each line item."""
    return line_items(spark, data_dir).select(
        "transaction_id", "product_id", "quantity", "price"
    )


ITEM_FIELDS_SQL = (
    f"WITH {SALES_CTE} SELECT transaction_id, product_id, quantity, price FROM items"
)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue of each line item."""
    return line_items(spark, data_dir).select("transaction_id", "product_id", "revenue")


LINE_REVENUE_SQL = (
    f"WITH {SALES_CTE} SELECT transaction_id, product_id, revenue FROM items"
)


def line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item, with its price and revenue."""
    items = baskets.build_line_items(Shop(spark, data_dir).transactions)
    return items.select(
        "transaction_id",
        "created_at",
        "customer_id",
        "product_id",
        "quantity",
        "price",
        "revenue",
    )


LINE_ITEMS_SQL = f"""
    WITH {SALES_CTE}
    SELECT transaction_id, {to_utc("created_at")} AS created_at, customer_id, product_id, quantity, price, revenue
    FROM items
"""


def product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product row's join keys to line items and categories."""
    return catalog.extract_product_keys(Shop(spark, data_dir).products)


PRODUCT_KEYS_SQL = (
    f"SELECT {try_parse_integer('id')} AS product_id, category_id FROM shop_products"
)


def join_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join line items to products to add ``category_id``, keeping unmatched items."""
    shop = Shop(spark, data_dir)
    items = catalog.join_products(
        baskets.build_line_items(shop.transactions), shop.products
    )
    return items.select(
        "transaction_id", "product_id", "quantity", "revenue", "category_id"
    )


JOIN_PRODUCT_SQL = f"""
    WITH {SALES_CTE}
    SELECT transaction_id, product_id, quantity, revenue, category_id
    FROM items LEFT JOIN ({PRODUCT_KEYS_SQL}) USING (product_id)
"""


def join_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join line items to categories to add both category levels, keeping unmatched items."""
    items = join_product(spark, data_dir)
    enriched_items = catalog.join_categories(items, Shop(spark, data_dir).categories)
    return enriched_items.select(*items.columns, *catalog.CATEGORY_COLUMNS)


JOIN_CATEGORY_SQL = f"""
    WITH {SALES_CTE}
    SELECT transaction_id, product_id, quantity, revenue, category_id, cat_level1, cat_level2 FROM joined
"""
