"""Revenue by category and product.

The functions take line items rather than transactions, so a basket cannot be exploded twice, and
the ``category_lookup`` from :func:`tillstream.operators.catalog.build_category_lookup`. Items are
pre-aggregated per product before the catalog join, which reduces a hot product to one row per map task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import shop_date, shop_month
from tillstream.functions.columns import all_not_null, sum_or_zero
from tillstream.functions.money import share_of, to_cents
from tillstream.operators.baskets import build_line_items
from tillstream.operators.catalog import (
    CATEGORY_COLUMNS,
    join_category_lookup,
    build_category_lookup,
)
from tillstream.operators.ordering import with_preceding_aggregates
from tillstream.sources.csv_files import load_tables, require_tables
from tillstream.sources.workspace import materialize


def compute_category_totals(
    items: DataFrame, category_lookup: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate ``line_count``, ``units`` and ``revenue`` by any combination of item and category columns."""
    item_keys = dict.fromkeys(
        key for key in ("product_id", *keys) if key not in CATEGORY_COLUMNS
    )
    measures = {
        "line_count": F.count("*"),
        "units": F.sum("quantity"),
        "revenue": F.sum("revenue"),
    }
    per_product = items.groupBy(*item_keys).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    weighted_sums = (
        F.sum(F.col(name) * F.col("listings")).alias(name) for name in measures
    )
    return (
        join_category_lookup(per_product, category_lookup)
        .groupBy(*keys)
        .agg(*weighted_sums)
    )


def category_revenue(
    items: DataFrame, category_lookup: DataFrame, exact: bool = False
) -> DataFrame:
    """Return ``line_count`` and ``total_revenue`` for every category pair that has line items.

    With ``exact``, revenue is summed as a decimal with scale 6, so that the totals are identical
    regardless of how the data is partitioned.
    """
    if exact:
        items = items.withColumn("revenue", F.col("revenue").cast("decimal(28, 6)"))
    totals = compute_category_totals(items, category_lookup, *CATEGORY_COLUMNS)
    return totals.select(
        *CATEGORY_COLUMNS,
        "line_count",
        F.col("revenue").cast("double").alias("total_revenue")
    )


def get_top_categories(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rows by ``total_revenue``, using a per-task top-k instead of a full sort."""
    return totals.orderBy(*_revenue_sort_order("total_revenue")).limit(top_n)


def top_categories(
    items: DataFrame, category_lookup: DataFrame, top_n: int = 10, exact: bool = False
) -> DataFrame:
    """Return the top category pairs by revenue. Unmatched items are ranked as the pair (null, null)."""
    return get_top_categories(
        category_revenue(items, category_lookup, exact).drop("line_count"), top_n
    )


def compute_top_categories_from_csv(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 10,
    locations: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the end-to-end batch job: load a directory of CSV exports and return the top category pairs by revenue."""
    tables = load_tables(spark, data_dir, locations)
    transactions, products, categories = require_tables(
        tables, "transactions", "product", "category"
    )
    return top_categories(
        build_line_items(transactions),
        build_category_lookup(products, categories),
        top_n,
    )


def compute_revenue_rollup(items: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Roll up totals per category pair (depth 2), department (1) and overall (0), with shares of parent revenue."""
    pair_totals = compute_category_totals(items, category_lookup, *CATEGORY_COLUMNS)
    sums = (
        sum_or_zero("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("total_revenue"),
    )
    depth = (2 - F.grouping("cat_level2")).alias("depth")
    subtotals = pair_totals.groupingSets(
        [CATEGORY_COLUMNS, ["cat_level1"]], *CATEGORY_COLUMNS
    ).agg(depth, *sums)
    # Unlike an empty grouping set, a global aggregate returns a grand total row even for empty input.
    rollup = subtotals.unionByName(
        pair_totals.agg(F.lit(0).alias("depth"), *sums), allowMissingColumns=True
    )

    parent_window = Window.partitionBy(
        "depth", F.when(F.col("depth") == 2, F.col("cat_level1"))
    )
    share = F.when(
        F.col("depth") > 0,
        share_of(F.col("total_revenue"), F.sum("total_revenue").over(parent_window)),
    )
    return rollup.select(
        "depth",
        *CATEGORY_COLUMNS,
        "line_count",
        "units",
        "total_revenue",
        share.alias("parent_share")
    )


def top_products_per_category(
    items: DataFrame, category_lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category pair. Each task applies a top-k before the shuffle."""
    valid_items = items.filter(all_not_null("product_id", "revenue"))
    rank_window = Window.partitionBy(*CATEGORY_COLUMNS).orderBy(
        to_cents("revenue").desc(), "product_id"
    )
    return (
        compute_category_totals(
            valid_items, category_lookup, *CATEGORY_COLUMNS, "product_id"
        )
        .select(
            *CATEGORY_COLUMNS,
            F.row_number().over(rank_window).alias("position"),
            "product_id",
            "units",
            "revenue"
        )
        .filter(F.col("position") <= top_n)
    )


def monthly_top_categories(
    items: DataFrame, category_lookup: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top category pairs, with their rank and revenue in the previous calendar month."""
    dated_items = _filter_valid_sales(items).withColumn(
        "sales_month", shop_month("created_at")
    )
    rank = F.row_number().over(
        Window.partitionBy("sales_month").orderBy(*_revenue_sort_order("revenue"))
    )
    ranked = compute_category_totals(
        dated_items, category_lookup, "sales_month", *CATEGORY_COLUMNS
    ).select("sales_month", rank.alias("position"), *CATEGORY_COLUMNS, "revenue")

    category_window = Window.partitionBy(*CATEGORY_COLUMNS).orderBy("sales_month")
    sold_last_month = F.lag("sales_month").over(category_window) == F.add_months(
        "sales_month", -1
    )
    previous_month_columns = {
        "previous_position": F.when(
            sold_last_month, F.lag("position").over(category_window)
        ),
        "previous_revenue": F.when(
            sold_last_month, F.lag("revenue").over(category_window)
        ),
    }
    return ranked.withColumns(previous_month_columns).filter(F.col("position") <= top_n)


def compute_daily_department_revenue(
    items: DataFrame, category_lookup: DataFrame
) -> DataFrame:
    """Return daily ``revenue`` per department from the shop's first sale to its last, filling missing dates with 0."""
    dated_items = _filter_valid_sales(items).withColumn(
        "sales_date", shop_date("created_at")
    )
    daily = materialize(
        compute_category_totals(
            dated_items, category_lookup, "cat_level1", "sales_date"
        ).drop("line_count", "units")
    )
    date_spine = daily.agg(
        F.sequence(F.min("sales_date"), F.max("sales_date"))
    ).scalar()
    departments = daily.select("cat_level1").distinct()
    zero_rows = departments.select(
        "cat_level1",
        F.explode(date_spine).alias("sales_date"),
        F.lit(0.0).alias("revenue"),
    )
    return (
        daily.unionByName(zero_rows)
        .groupBy("cat_level1", "sales_date")
        .agg(F.sum("revenue").alias("revenue"))
    )


def daily_sales_trend(items: DataFrame, category_lookup: DataFrame) -> DataFrame:
    """Return daily revenue per department, with its seven-day moving average and month-to-date total."""
    trailing_7d_window = (
        Window.partitionBy("cat_level1").orderBy("sales_date").rowsBetween(-6, 0)
    )
    mtd_window = Window.partitionBy(
        "cat_level1", F.trunc("sales_date", "month")
    ).orderBy("sales_date")
    return compute_daily_department_revenue(items, category_lookup).withColumns(
        {
            "average_7d": F.avg("revenue").over(trailing_7d_window),
            "month_to_date": F.sum("revenue").over(mtd_window),
        }
    )


def classify_products_by_revenue(
    items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the cumulative share of higher-ranked products."""
    valid_items = items.filter(all_not_null("product_id"))
    totals = valid_items.groupBy("product_id").agg(
        to_cents(F.sum("revenue")).alias("revenue")
    )
    positive_totals = materialize(totals.filter(F.col("revenue") > 0))

    # Use decimals, so that a product exactly on a class boundary is classified deterministically.
    amount = F.col("revenue").try_cast("decimal(24, 2)")
    grand_total = positive_totals.agg(F.sum(amount)).scalar()
    ranked = with_preceding_aggregates(
        positive_totals.withColumn("shortfall", -F.col("revenue")),
        order_by=["shortfall", "product_id"],
        sums={"products_before": F.lit(1), "revenue_before": amount},
    )
    preceding_revenue = F.col("revenue_before")
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("products_before") + 1).alias("position"),
        (
            (preceding_revenue + amount).cast("double") / grand_total.cast("double")
        ).alias("cumulative_share"),
        F.when(preceding_revenue * 100 < grand_total * a_percent, "A")
        .when(preceding_revenue * 100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def compute_region_revenue(
    items: DataFrame, category_lookup: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate buyers and revenue per home region and department. ``regions`` must have one row per customer."""
    valid_items = items.filter(all_not_null("revenue")).select(
        "customer_id", "product_id", "revenue"
    )
    per_customer = (
        join_category_lookup(valid_items, category_lookup)
        .groupBy("customer_id", "cat_level1")
        .agg(F.sum(F.col("revenue") * F.col("listings")).alias("revenue"))
    )
    region_total = F.sum("revenue").over(Window.partitionBy("home_region"))
    return (
        per_customer.join(regions, "customer_id", "left")
        .groupBy("home_region", "cat_level1")
        .agg(F.count("customer_id").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("region_share", share_of(F.col("revenue"), region_total))
    )


def _revenue_sort_order(revenue_col: str) -> list[Column]:
    return [
        to_cents(revenue_col).desc_nulls_last(),
        *map(F.asc_nulls_last, CATEGORY_COLUMNS),
    ]


def _filter_valid_sales(items: DataFrame) -> DataFrame:
    return items.filter(all_not_null("created_at", "revenue"))
