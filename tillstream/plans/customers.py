"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import customers
from tillstream.plans.sql import SALES_CTE, to_shop_time
from tillstream.sources.shop import Shop

_CUSTOMER_ORDERS_CTE = f"""
    {SALES_CTE},
    customer_orders AS (
        SELECT *, {to_shop_time("created_at")}::DATE AS day
        FROM orders WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
    )"""


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) scores."""
    return customers.assign_rfm_segments(
        customers.compute_rfm_features(Shop(spark, data_dir).transactions)
    )


CUSTOMER_RFM_SEGMENTS_SQL = f"""
    WITH {_CUSTOMER_ORDERS_CTE},
    habits AS (
        SELECT customer_id, (max(max(day)) OVER () - max(day))::INTEGER AS recency_days,
               count(DISTINCT transaction_id) AS order_count, round(coalesce(sum(basket_value), 0), 2) AS spend
        FROM customer_orders GROUP BY customer_id
    ),
    scores AS (
        SELECT *,
               (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
               (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
               (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
        FROM habits
    )
    SELECT *, concat(r_score, f_score, m_score) AS segment FROM scores
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Shop(spark, data_dir).transactions)


COHORT_RETENTION_SQL = f"""
    WITH {_CUSTOMER_ORDERS_CTE},
    cohorts AS (
        SELECT customer_id, date_trunc('month', min(day))::DATE AS cohort_month FROM customer_orders GROUP BY ALL
    ),
    sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / min(size) AS retention,
           coalesce(sum(basket_value), 0) AS revenue
    FROM customer_orders JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared emails or devices into households."""
    return customers.resolve_households(Shop(spark, data_dir).customers)


LINKED_ACCOUNTS_SQL = """
    WITH RECURSIVE contacts AS (
        SELECT customer_id, 'email ' || lower(trim(email, ' ')) AS contact
        FROM shop_customers WHERE trim(email, ' ') <> ''
        UNION SELECT customer_id, 'device ' || device_id FROM shop_customers WHERE trim(device_id, ' ') <> ''
    ),
    ties AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
    links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
    reached (customer_id, origin) AS (
        SELECT customer_id, customer_id FROM shop_customers
        UNION SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
    )
    SELECT customer_id, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
    FROM reached GROUP BY customer_id
"""
