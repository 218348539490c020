"""Item-to-item product recommendations based on consecutive purchases.

The strength of a relation between two products depends on how often the same customer buys them
consecutively, within a basket or across adjacent baskets. This needs one link per purchase rather than
all pairs of a customer's purchases. The model keeps every relation. A candidate's score is the maximum,
over the customer's purchased products, of relation strength times purchase count. Ties, including
scores of 0, are broken by popularity. Customers are never cross-joined with the full catalog.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date
from tillstream.functions.columns import all_not_null
from tillstream.models.outcome import ModelResult, report_metrics
from tillstream.operators.joins import join_skewed
from tillstream.operators.ordering import with_next_value, with_row_index
from tillstream.sources.workspace import materialize

_PURCHASE_COLUMNS = ("customer_id", "product_id", "created_at")
# Pseudo-count added to each product's links, so that rarely bought products don't get overconfident scores.
_PRIOR_LINKS = 10
_RANKS_PER_CHUNK = 1000
_POSITIONS_PER_PAGE = 32
_ROWS_PER_TASK = 500_000


def distinct_purchases(items: DataFrame) -> DataFrame:
    """Return deduplicated (customer, product, timestamp) rows, dropping any with nulls."""
    return materialize(
        items.filter(all_not_null(*_PURCHASE_COLUMNS))
        .select(*_PURCHASE_COLUMNS)
        .distinct()
    )


class Recommender:
    """Recommender fitted on :func:`distinct_purchases`. Products are keyed by zero-based popularity ``rank``."""

    def __init__(self, purchases: DataFrame) -> None:
        buyers = materialize(
            purchases.groupBy("product_id").agg(
                (-F.count_distinct("customer_id")).alias("obscurity")
            )
        )
        self._products = materialize(
            with_row_index(buyers, ["obscurity", "product_id"], "rank").drop(
                "obscurity"
            )
        )
        ranked = join_skewed(purchases, self._products, "product_id").drop("product_id")
        self._purchases = materialize(ranked)
        self._owned = materialize(
            self._purchases.groupBy("customer_id", "rank").agg(
                F.count("*").alias("times")
            )
        )
        self._customers = materialize(
            self._owned.groupBy("customer_id").agg(F.count("*").alias("owns"))
        )

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return each customer's top unpurchased products, with ``position``, ``product_id`` and ``score``.

        For a customer who owns k products, each product's first k + ``top_n`` relations contain ``top_n`` new
        products that outrank the rest, so a best-seller's long list is never fully exploded. The row count is
        still quadratic in k, so candidates below the customer's threshold are pruned before aggregation.
        """
        pages = self._relations()
        list_ranges = pages.groupBy("rank").agg(
            F.min("first").alias("first"), F.sum("length").alias("length")
        )
        owned = join_skewed(self._owned, self._customers, "customer_id")
        seeds = materialize(join_skewed(owned, list_ranges, "rank", "inner"))
        thresholds = self._bars(seeds, pages, top_n)

        depth = F.least(F.col("owns") + top_n, "length")
        score, threshold = F.col("score"), F.col("bar")
        meets_threshold = (
            threshold.isNull()
            | (score > threshold)
            | ((score == threshold) & (F.col("rank") <= F.col("bar_rank")))
        )
        related = _get_related_products(
            join_skewed(seeds, thresholds, "customer_id"), pages, depth
        ).filter(meets_threshold)
        popular, row_count = _get_popular_products(
            join_skewed(self._customers, thresholds, "customer_id", "anti"), top_n
        )
        candidates = popular.unionByName(related.select(popular.columns))
        return self._named(
            self._best(candidates, row_count + _sum_column(seeds, depth), top_n)
        )

    def most_popular(self, top_n: int = 10) -> DataFrame:
        """Return the popularity baseline: each customer's unpurchased products with the most buyers."""
        popular, row_count = _get_popular_products(self._customers, top_n)
        return self._named(self._best(popular, row_count, top_n))

    def _relations(self) -> DataFrame:
        """Build all relations, with a global index ``place`` ordered by product and then by descending strength.

        Each row holds one product's ``relations`` for one ``page``, so that a join fetches them in batches.
        """
        # Baskets are unordered, so use a hash to give each basket its own pseudo-random product order.
        hashed = self._purchases.withColumn(
            "lot", F.xxhash64("customer_id", "created_at", "rank")
        )
        pairs = with_next_value(
            hashed, "customer_id", ["created_at", "lot"], "rank", "related"
        )
        bidirectional = F.stack(F.lit(2), "rank", "related", "related", "rank").alias(
            "rank", "related"
        )
        links = (
            pairs.filter(F.col("rank") != F.col("related"))
            .select(bidirectional)
            .groupBy("rank", "related")
            .count()
        )
        smoothed_totals = self._purchases.groupBy("rank").agg(
            (2 * F.count("*") + _PRIOR_LINKS).alias("chances")
        )
        neg_strength = (-F.col("count") / F.col("chances")).alias("weakness")
        weighted = materialize(
            join_skewed(links, smoothed_totals, "rank").select(
                "rank", neg_strength, "related"
            )
        )
        indexed = with_row_index(weighted, weighted.columns, "place")
        relation = F.struct("place", "related", (-F.col("weakness")).alias("strength"))
        pages = indexed.groupBy("rank", _page_index("place").alias("page")).agg(
            F.min("place").alias("first"),
            F.count("*").alias("length"),
            F.collect_list(relation).alias("relations"),
        )
        return materialize(pages)

    def _bars(self, seeds: DataFrame, pages: DataFrame, top_n: int) -> DataFrame:
        """Return each customer's pruning threshold: the score and rank at position ``top_n`` in a shallow scan.

        Scanning more relations can only improve the top N, so lower candidates are safe to prune. Scan depth
        affects cost but not results. Customers with too few candidates in the scan get no threshold.
        """
        depth = F.least(2 + F.floor(2 * top_n / F.col("owns")), "length")
        candidates = _get_related_products(seeds, pages, depth).select(
            "customer_id", "rank", "score"
        )
        nth_best = self._best(candidates, _sum_column(seeds, depth), top_n).filter(
            F.col("position") == top_n
        )
        return materialize(
            nth_best.select(
                "customer_id",
                F.col("score").alias("bar"),
                F.col("rank").alias("bar_rank"),
            )
        )

    def _best(
        self, candidates: DataFrame, max_candidates: int, top_n: int
    ) -> DataFrame:
        """Return each customer's top unpurchased candidates. ``max_candidates`` is an upper bound on input rows."""
        owned = self._owned.select("customer_id", "rank", F.lit(True).alias("is_owned"))
        combined = candidates.unionByName(owned, allowMissingColumns=True)
        position = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("score"), "rank")
        )
        # Repartition first, or a task that explodes candidates would buffer them all for partial aggregation.
        return (
            _repartition_by_row_count(
                combined, max_candidates + owned.count(), "customer_id", "rank"
            )
            .groupBy("customer_id", "rank")
            .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
            .filter(F.col("owned") == 0)
            .withColumn("position", position)
            .filter(F.col("position") <= top_n)
        )

    def _named(self, recommendations: DataFrame) -> DataFrame:
        with_product_ids = join_skewed(recommendations, self._products, "rank", "inner")
        return with_product_ids.select("customer_id", "position", "product_id", "score")


def _page_index(index_column: str) -> Column:
    return F.floor(F.col(index_column) / _POSITIONS_PER_PAGE)


def _get_related_products(
    seeds: DataFrame, pages: DataFrame, depth: Column
) -> DataFrame:
    """Return the ``rank`` and ``score`` of the top ``depth`` products related to each owned product in ``seeds``."""
    page_numbers = F.explode(F.sequence(_page_index("first"), _page_index("last")))
    page_lookups = seeds.withColumn("last", F.col("first") + depth - 1).withColumn(
        "page", page_numbers
    )
    return (
        join_skewed(
            page_lookups,
            pages.select("page", "rank", "relations"),
            ["page", "rank"],
            "inner",
        )
        .select("*", F.inline("relations"))
        .filter(F.col("place") <= F.col("last"))
        .withColumns(
            {"rank": F.col("related"), "score": F.col("times") * F.col("strength")}
        )
    )


def _get_popular_products(customers: DataFrame, top_n: int) -> tuple[DataFrame, int]:
    """Return the top ``owns + top_n`` ranks per customer, so that enough are unpurchased, and the total row count."""
    num_ranks = F.col("owns") + top_n
    row_count = _sum_column(customers, num_ranks)
    rank_limits = customers.select("customer_id", (num_ranks - 1).alias("last"))
    # The guest account needs most of the catalog, so generate the ranks in chunks to avoid skew.
    chunks = rank_limits.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(_RANKS_PER_CHUNK)))
    )
    ranks = F.sequence("first", F.least("last", F.col("first") + _RANKS_PER_CHUNK - 1))
    repartitioned = _repartition_by_row_count(chunks, row_count, "customer_id", "first")
    return (
        repartitioned.select(
            "customer_id", F.explode(ranks).alias("rank"), F.lit(0.0).alias("score")
        ),
        row_count,
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition for ``row_count`` rows. Spark would size partitions by compressed bytes and create too few."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(row_count / _ROWS_PER_TASK)), *keys
    )


def backtest(items: DataFrame, held_out_days: int = 56, top_n: int = 10) -> ModelResult:
    """Train on all but the last ``held_out_days`` and count the recommendations purchased in that period."""
    purchases = distinct_purchases(items)
    day = shop_date("created_at")
    cutoff_day = purchases.agg(F.unix_date(F.max(day)) - held_out_days).first()[0]
    held_out = F.unix_date(day) > F.lit(cutoff_day)

    def count_hits(recommendations: DataFrame) -> int:
        purchased = (
            purchases.filter(held_out).select("customer_id", "product_id").distinct()
        )
        return recommendations.join(purchased, purchased.columns, "left_semi").count()

    recommender = Recommender(purchases.filter(~held_out))
    recommendations = materialize(recommender.recommend(top_n))
    baseline = recommender.most_popular(top_n)
    return report_metrics(
        "Recommendations",
        recommendations,
        hits=count_hits(recommendations),
        baseline_hits=count_hits(baseline),
    )
