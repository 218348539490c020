"""Product affinity based on co-purchases, shared buyers and view sequences."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.operators.graphs import page_rank
from tillstream.operators.joins import join_skewed
from tillstream.operators.overlaps import find_overlapping_pairs
from tillstream.operators.sessions import filter_by_event_name, count_transitions
from tillstream.sources.workspace import materialize


def _build_memberships(items: DataFrame, group_col: str) -> DataFrame:
    valid = items.filter(all_not_null("product_id", group_col))
    return materialize(
        valid.select(
            F.col("product_id").alias("item"), F.col(group_col).alias("group")
        ).distinct()
    )


def find_co_purchased_pairs(items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    memberships = _build_memberships(items, "transaction_id")
    min_overlap = F.lit(min_baskets)
    pairs = find_overlapping_pairs(
        memberships, min_baskets, lambda _: min_overlap, lambda *_: min_overlap
    )
    total_baskets = memberships.agg(F.count_distinct("group")).scalar()
    confidence_ab = F.col("shared") / F.col("size_a")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("baskets"),
        confidence_ab.alias("confidence_ab"),
        (F.col("shared") / F.col("size_b")).alias("confidence_ba"),
        (confidence_ab * total_baskets / F.col("size_b")).alias("lift"),
    )


def find_similar_products(
    items: DataFrame, min_similarity: float = 0.5, min_buyers: int = 5
) -> DataFrame:
    """Return all product pairs whose buyer sets have a Jaccard ``similarity`` of at least ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    numerator, denominator = Fraction(str(min_similarity)).as_integer_ratio()
    pairs = find_overlapping_pairs(
        _build_memberships(items, "customer_id"),
        min_buyers,
        needed_by_item=lambda size: F.ceil(size * numerator / denominator),
        needed_by_pair=lambda size_a, size_b: F.ceil(
            (size_a + size_b) * numerator / (numerator + denominator)
        ),
    )
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        (F.col("shared") / union_size).alias("similarity"),
    )


def mine_frequent_itemsets(
    items: DataFrame, min_support: float = 0.001, min_baskets: int = 5
) -> DataFrame:
    """Return itemsets of any size that meet both the ``min_support`` and ``min_baskets`` thresholds.

    Infrequent products are filtered out before baskets are aggregated. The number of frequent products
    is at most the mean basket size divided by ``min_support``, which bounds even the largest basket.
    """
    memberships = _build_memberships(items, "transaction_id")
    total_baskets = memberships.select("group").distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * Fraction(str(min_support))))
    frequent_items = (
        memberships.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    frequent_memberships = join_skewed(memberships, frequent_items, "item", "left_semi")
    baskets = materialize(
        frequent_memberships.groupBy("group").agg(F.collect_list("item").alias("items"))
    )

    # Subtract 0.5 so that FPGrowth converts the support fraction back to the exact count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(min_count, baskets.count()),
        numPartitions=int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "products"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / total_baskets).alias("support"),
    )


def compute_product_page_rank(clicks: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each viewed product's PageRank ``score`` from product-to-product transitions within sessions."""
    transitions = materialize(
        count_transitions(filter_by_event_name(clicks, "view_item"), "product_id")
    )
    products = transitions.select(F.col("source").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return page_rank(products, edges, damping).withColumnRenamed("node", "product_id")
