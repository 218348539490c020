"""Revenue reports by category and product."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import revenue
from tillstream.operators.baskets import build_line_items
from tillstream.operators.customers import get_home_regions
from tillstream.plans.inputs import load_items_and_category_lookup
from tillstream.plans.sql import SALES_CTE, to_shop_time
from tillstream.sources.shop import Shop


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by category pair, including unmatched line items."""
    return revenue.category_revenue(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


CATEGORY_REVENUE_SQL = f"""
    WITH {SALES_CTE}
    SELECT cat_level1, cat_level2, count(*) AS line_count, sum(revenue) AS total_revenue FROM joined GROUP BY ALL
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 category pairs by revenue."""
    return revenue.top_categories(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


TOP_CATEGORIES_SQL = f"""
    SELECT cat_level1, cat_level2, total_revenue FROM ({CATEGORY_REVENUE_SQL})
    ORDER BY round(total_revenue, 2) DESC NULLS LAST, cat_level1 NULLS LAST, cat_level2 NULLS LAST LIMIT 10
"""


def revenue_top_n(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` category pairs by revenue, with their line item counts."""
    return revenue.get_top_categories(category_revenue(spark, data_dir), top_n)


REVENUE_TOP_N_SQL = f"""
    SELECT * FROM ({CATEGORY_REVENUE_SQL})
    ORDER BY round(total_revenue, 2) DESC NULLS LAST, cat_level1 NULLS LAST, cat_level2 NULLS LAST LIMIT 10
"""


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue to subcategory, department and grand total, with each row's share of its parent."""
    return revenue.compute_revenue_rollup(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


CATEGORY_REVENUE_ROLLUP_SQL = f"""
    WITH {SALES_CTE},
    nodes AS (
        SELECT (2 - grouping(cat_level1) - grouping(cat_level2))::INTEGER AS depth, cat_level1, cat_level2,
               count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(revenue) AS total_revenue
        FROM joined GROUP BY ROLLUP (cat_level1, cat_level2)
    )
    SELECT node.*,
           CASE WHEN round(parent.total_revenue, 2) <> 0 THEN node.total_revenue / parent.total_revenue END
               AS parent_share
    FROM nodes node LEFT JOIN nodes parent
      ON parent.depth = node.depth - 1 AND (parent.depth = 0 OR parent.cat_level1 IS NOT DISTINCT FROM node.cat_level1)
"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue in each category pair."""
    return revenue.top_products_per_category(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
    WITH {SALES_CTE}
    SELECT cat_level1, cat_level2,
           row_number() OVER (
               PARTITION BY cat_level1, cat_level2 ORDER BY round(sum(joined.revenue), 2) DESC, product_id
           )::INTEGER AS position,
           product_id, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
    FROM joined WHERE product_id IS NOT NULL AND revenue IS NOT NULL
    GROUP BY cat_level1, cat_level2, product_id QUALIFY position <= 10
"""


def monthly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 category pairs by revenue, with their previous month's rank and revenue."""
    return revenue.monthly_top_categories(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


MONTHLY_TOP_CATEGORIES_SQL = f"""
    WITH {SALES_CTE},
    monthly AS (
        SELECT date_trunc('month', {to_shop_time("created_at")})::DATE AS sales_month, cat_level1, cat_level2,
               sum(revenue) AS revenue
        FROM joined WHERE revenue IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
    ),
    ranked AS (
        SELECT sales_month, row_number() OVER (
                   PARTITION BY sales_month ORDER BY round(revenue, 2) DESC, cat_level1, cat_level2
               )::INTEGER AS position, cat_level1, cat_level2, revenue
        FROM monthly
    )
    SELECT this.*, earlier.position AS previous_position, earlier.revenue AS previous_revenue
    FROM ranked this LEFT JOIN ranked earlier
      ON earlier.sales_month = this.sales_month - INTERVAL 1 MONTH
     AND earlier.cat_level1 IS NOT DISTINCT FROM this.cat_level1
     AND earlier.cat_level2 IS NOT DISTINCT FROM this.cat_level2
    WHERE this.position <= 10
"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-filled daily revenue per department, with a 7-day moving average and a month-to-date total."""
    return revenue.daily_sales_trend(
        *load_items_and_category_lookup(Shop(spark, data_dir))
    )


DAILY_SALES_TREND_SQL = f"""
    WITH {SALES_CTE},
    daily AS (
        SELECT cat_level1, {to_shop_time("created_at")}::DATE AS sales_date, sum(revenue) AS revenue
        FROM joined WHERE revenue IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date FROM daily
    ),
    slots AS (SELECT DISTINCT cat_level1, calendar.sales_date FROM daily, calendar),
    series AS (
        SELECT slots.*, coalesce(revenue, 0) AS revenue
        FROM slots LEFT JOIN daily
          ON daily.sales_date = slots.sales_date AND daily.cat_level1 IS NOT DISTINCT FROM slots.cat_level1
    )
    SELECT *, avg(revenue) OVER (PARTITION BY cat_level1 ORDER BY sales_date ROWS 6 PRECEDING) AS average_7d,
           sum(revenue) OVER (PARTITION BY cat_level1, date_trunc('month', sales_date) ORDER BY sales_date)
               AS month_to_date
    FROM series
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return revenue.classify_products_by_revenue(
        build_line_items(Shop(spark, data_dir).transactions)
    )


PRODUCT_REVENUE_CLASSES_SQL = f"""
    WITH {SALES_CTE},
    totals AS (
        SELECT product_id, round(sum(revenue) * 100)::HUGEINT AS cents
        FROM items WHERE product_id IS NOT NULL GROUP BY ALL HAVING cents > 0
    ),
    ranked AS (
        SELECT *, row_number() OVER ranking AS position, sum(cents) OVER ranking AS so_far, sum(cents) OVER () AS whole
        FROM totals WINDOW ranking AS (ORDER BY cents DESC, product_id)
    )
    SELECT product_id, cents / 100 AS revenue, position, so_far / whole AS cumulative_share,
           CASE WHEN (so_far - cents) * 100 < whole * 80 THEN 'A'
                WHEN (so_far - cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS revenue_class
    FROM ranked
"""


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer home region and department."""
    shop = Shop(spark, data_dir)
    return revenue.compute_region_revenue(
        *load_items_and_category_lookup(shop), get_home_regions(shop.customers)
    )


REGION_CATEGORY_REVENUE_SQL = f"""
    WITH {SALES_CTE},
    regions AS (SELECT customer_id, min(home_region) AS home_region FROM shop_customers GROUP BY ALL),
    totals AS (
        SELECT home_region, cat_level1, count(DISTINCT customer_id) AS buyers, sum(revenue) AS revenue
        FROM joined LEFT JOIN regions USING (customer_id) WHERE revenue IS NOT NULL GROUP BY ALL
    )
    SELECT *, CASE WHEN round(sum(revenue) OVER area, 2) <> 0 THEN revenue / sum(revenue) OVER area END AS region_share
    FROM totals WINDOW area AS (PARTITION BY home_region)
"""
