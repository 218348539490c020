"""Product affinity queries for cross-selling and navigation."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import affinity
from tillstream.operators.baskets import build_line_items
from tillstream.plans.sql import SALES_CTE
from tillstream.sources.shop import Shop

_BASKET_CONTENTS_CTE = f"""
    {SALES_CTE},
    contents AS (SELECT DISTINCT transaction_id, product_id FROM items WHERE product_id IS NOT NULL),
    population AS (SELECT count(DISTINCT transaction_id) AS n FROM contents)"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with confidence and lift."""
    return affinity.find_co_purchased_pairs(
        build_line_items(Shop(spark, data_dir).transactions)
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH {_BASKET_CONTENTS_CTE},
    sized AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS size FROM contents)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
           count(*) / a.size AS confidence_ab, count(*) / b.size AS confidence_ba,
           count(*) * (SELECT n FROM population) / (a.size * b.size) AS lift
    FROM sized a JOIN sized b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size HAVING count(*) >= 3
"""


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs whose buyer sets have a Jaccard similarity of at least 0.5, with no false negatives."""
    return affinity.find_similar_products(
        build_line_items(Shop(spark, data_dir).transactions)
    )


APPROX_SIMILAR_PRODUCTS_SQL = f"""
    WITH {SALES_CTE},
    buyers AS (
        SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS size
        FROM items WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY customer_id, product_id QUALIFY size >= 5
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM buyers a JOIN buyers b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.size, b.size HAVING similarity >= 0.5
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of any size that have at least 0.1% support and appear in at least five baskets."""
    return affinity.mine_frequent_itemsets(
        build_line_items(Shop(spark, data_dir).transactions)
    )


FREQUENT_ITEMSETS_SQL = f"""
    WITH RECURSIVE {_BASKET_CONTENTS_CTE},
    needed AS (SELECT greatest(5, ceil(n / 1000)) FROM population),
    singles AS (
        SELECT product_id, list(transaction_id) AS holders FROM contents GROUP BY ALL HAVING count(*) >= (FROM needed)
    ),
    bundles (members, holders) AS (
        SELECT [product_id], holders FROM singles
        UNION ALL
        SELECT list_append(members, product_id), list_intersect(bundles.holders, singles.holders) AS shared
        FROM bundles JOIN singles ON product_id > members[-1] WHERE len(shared) >= (FROM needed)
    )
    SELECT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size, len(holders) AS baskets,
           len(holders) / (SELECT n FROM population) AS support
    FROM bundles
"""


def product_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank over visitors' browsing paths."""
    return affinity.compute_product_page_rank(Shop(spark, data_dir).clicks)
