"""Stateful streaming queries. Each runs until the topic is drained, then reads back its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.scoring import ACTIVITY_MODEL
from tillstream.plans.inputs import drain_topic
from tillstream.plans.sql import EVENTS_CTE, to_utc
from tillstream.sources.shop import Shop
from tillstream.streaming import carts, dashboards, payments, visits

_TIMED_EVENTS_CTE = (
    f"{EVENTS_CTE}, timed AS (SELECT * FROM events WHERE event_time IS NOT NULL)"
)


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored messages in 10-minute tumbling windows."""
    output_path = drain_topic(
        Shop(spark, data_dir), dashboards.start_prediction_counts, ACTIVITY_MODEL
    )
    return dashboards.read_prediction_counts(spark, output_path)


STREAM_PREDICTION_COUNTS_SQL = f"""
    WITH {_TIMED_EVENTS_CTE}
    SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, count(*) AS messages,
           sum(prediction)::BIGINT AS positives, positives / messages AS positive_rate
    FROM timed GROUP BY window_start
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most viewed products per one-hour window, sliding every 15 minutes."""
    output_path = drain_topic(Shop(spark, data_dir), dashboards.start_trending_products)
    return dashboards.read_trending_products(spark, output_path)


STREAM_TRENDING_PRODUCTS_SQL = f"""
    WITH {_TIMED_EVENTS_CTE},
    seen AS (
        SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
               payload['product_id'] AS product_id
        FROM timed WHERE payload['event_name'] = 'view_item' AND payload['product_id'] <> ''
    )
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INTEGER AS position,
           product_id, count(*) AS views
    FROM seen GROUP BY window_start, product_id QUALIFY position <= 10
"""


def stream_region_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored messages by day and customer home region."""
    shop = Shop(spark, data_dir)
    output_path = drain_topic(
        shop, dashboards.start_region_predictions, ACTIVITY_MODEL, shop.customers
    )
    return dashboards.read_region_predictions(spark, output_path)


STREAM_REGION_PREDICTIONS_SQL = f"""
    WITH {_TIMED_EVENTS_CTE},
    regions AS (SELECT customer_id::VARCHAR AS id, min(home_region) AS home_region FROM shop_customers GROUP BY ALL)
    SELECT event_date, home_region, count(*) AS messages, sum(prediction)::BIGINT AS positives
    FROM timed LEFT JOIN regions ON id = payload['customer_id'] GROUP BY ALL
"""


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's clicks into visits using a 30-minute inactivity gap."""
    return visits.read_visits(
        spark, drain_topic(Shop(spark, data_dir), visits.start_visits)
    )


STREAM_VISIT_WINDOWS_SQL = f"""
    WITH {_TIMED_EVENTS_CTE},
    gaps AS (
        SELECT payload['customer_id'] AS customer_id, payload['event_name'] AS event_name, event_time,
               seconds - lag(seconds) OVER (PARTITION BY payload['customer_id'] ORDER BY seconds) AS gap
        FROM timed WHERE payload['customer_id'] <> ''
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY customer_id ORDER BY event_time) AS visit FROM gaps
    )
    SELECT customer_id, min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS messages,
           count(*) FILTER (event_name = 'add_to_cart') AS cart_adds
    FROM numbered GROUP BY customer_id, visit
"""


def stream_cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cart contents for each session."""
    return carts.read_carts(
        spark, drain_topic(Shop(spark, data_dir), carts.start_carts)
    )


STREAM_CART_STATE_SQL = f"""
    WITH {_TIMED_EVENTS_CTE},
    clicks AS (
        SELECT payload['session_id'] AS session_id, payload['product_id'] AS product_id,
               payload['event_name'] AS event_name, payload['quantity'] AS stated, event_time,
               row_number() OVER (ORDER BY event_time, partition, "offset") AS turn
        FROM timed WHERE payload['session_id'] <> ''
    )
    SELECT session_id, product_id,
           CASE WHEN regexp_full_match(stated, '[0-9]{{1,9}}') THEN greatest(stated::INTEGER, 1) ELSE 1 END AS quantity,
           event_time AS added_at
    FROM clicks added
    WHERE event_name = 'add_to_cart' AND product_id <> '' AND NOT EXISTS (
        FROM clicks later
        WHERE later.session_id = added.session_id AND later.turn > added.turn AND (
            later.event_name = 'checkout'
            OR later.event_name IN ('add_to_cart', 'remove_from_cart') AND later.product_id = added.product_id))
"""


def stream_checkout_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join checkout clicks to payments made within the next 15 minutes, keeping unpaid checkouts."""
    shop = Shop(spark, data_dir)
    output_path = drain_topic(
        shop, payments.start_checkout_matches, shop.stream("shop_transactions")
    )
    return payments.read_checkout_matches(spark, output_path)


STREAM_CHECKOUT_MATCHES_SQL = f"""
    WITH {_TIMED_EVENTS_CTE},
    checkouts AS (
        SELECT partition, "offset", payload['session_id'] AS session_id, event_time AS checkout_at
        FROM timed WHERE payload['event_name'] = 'checkout' AND payload['session_id'] <> ''
    ),
    payments AS (
        SELECT session_id::VARCHAR AS payer, transaction_id, {to_utc("created_at")} AS created_at FROM shop_transactions
    )
    SELECT checkouts.*, transaction_id, created_at
    FROM checkouts LEFT JOIN payments
      ON payer = session_id AND created_at BETWEEN checkout_at AND checkout_at + INTERVAL 15 MINUTES
"""
