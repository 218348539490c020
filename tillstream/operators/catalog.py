"""Product category lookups.

Product ids are integers in baskets but strings in the product table, so the latter are parsed as
integers. Category ids match as exact strings. Both joins are ordinary left joins: unmatched rows
are kept with null category names, and duplicate keys produce one row per match.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import as_integer
from tillstream.operators.joins import join_skewed

# Category hierarchy: department, then subcategory.
CATEGORY_COLUMNS = ("cat_level1", "cat_level2")


def extract_product_keys(
    products: DataFrame, parse_id: Callable[[Column], Column] = as_integer
) -> DataFrame:
    """Select ``product_id`` and ``category_id`` from each product row. Unparseable ids become null.

    Ids are 32-bit by default, as in baskets. Pass ``as_plain_decimal`` to parse ids of any width.
    """
    return products.select(parse_id(F.col("id")).alias("product_id"), "category_id")


def join_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left join items to products, adding the ``category_id`` of every matching product row."""
    return join_skewed(items, extract_product_keys(products), "product_id")


def join_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join to categories on ``category_id``, adding the columns of every matching row."""
    return join_skewed(df, categories, "category_id")


def build_category_lookup(
    products: DataFrame,
    categories: DataFrame,
    parse_id: Callable[[Column], Column] = as_integer,
) -> DataFrame:
    """Return one row per product and category pair, with the number of join matches as ``listings``.

    Reports weight their totals by ``listings``. This gives the same result as the row-level joins
    while avoiding fan-out on duplicate keys.
    """
    joined = join_categories(
        extract_product_keys(products, parse_id),
        categories.select("category_id", *CATEGORY_COLUMNS),
    )
    return joined.groupBy("product_id", *CATEGORY_COLUMNS).agg(
        F.count("*").alias("listings")
    )


def join_category_lookup(df: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Add the ``build_category_lookup`` columns. Unmatched products get null categories and ``listings`` of 1."""
    return join_skewed(df, category_lookup, "product_id").fillna({"listings": 1})
