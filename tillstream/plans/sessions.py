"""Reports on browsing sessions."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import sessions
from tillstream.operators.baskets import build_line_items
from tillstream.operators.history import build_session_history
from tillstream.plans.sql import (
    VERSION_ORDER_BY,
    SALES_CTE,
    try_parse_integer,
    to_shop_time,
    to_utc,
)
from tillstream.sources.shop import Shop

_PAID_SESSIONS_SUBQUERY = (
    "(SELECT session_id FROM shop_transactions WHERE session_id IS NOT NULL)"
)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-session features and flag sessions that ended in a purchase."""
    shop = Shop(spark, data_dir)
    return sessions.session_features(shop.clicks, shop.transactions)


SESSION_FEATURES_SQL = f"""
    SELECT session_id, min(customer_id) AS customer_id,
           first(traffic_source ORDER BY ts NULLS LAST, row_no) AS traffic_source, {to_utc("min(ts)")} AS started_at,
           (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000 AS duration_ms, count(*) AS click_count,
           count(*) FILTER (event_name = 'view_item') AS views, count(*) FILTER (event_name = 'search') AS searches,
           count(*) FILTER (event_name = 'add_to_cart') AS cart_adds,
           count(*) FILTER (event_name = 'add_promo') AS promos, count(DISTINCT product_id) AS products,
           session_id IN {_PAID_SESSIONS_SUBQUERY} AS purchased
    FROM click_stream WHERE session_id IS NOT NULL GROUP BY session_id
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel stage, from product view to payment, by traffic source."""
    shop = Shop(spark, data_dir)
    return sessions.conversion_funnel(shop.clicks, shop.transactions)


CONVERSION_FUNNEL_SQL = """
    WITH clicks AS (SELECT * FROM click_stream WHERE session_id IS NOT NULL AND ts IS NOT NULL),
    viewing AS (
        SELECT session_id, first(traffic_source ORDER BY ts, row_no) AS traffic_source,
               min(ts) FILTER (event_name = 'view_item') AS viewed_at
        FROM clicks GROUP BY session_id
    ),
    carting AS (
        SELECT *, (SELECT min(ts) FROM clicks c
                   WHERE c.session_id = s.session_id AND event_name = 'add_to_cart' AND ts >= viewed_at) AS carted_at
        FROM viewing s
    ),
    leaving AS (
        SELECT *, (SELECT min(ts) FROM clicks c
                   WHERE c.session_id = s.session_id AND event_name = 'checkout' AND ts >= carted_at) AS checkout_at
        FROM carting s
    ),
    paying AS (
        SELECT *, (SELECT min(created_at) FROM shop_transactions t
                   WHERE t.session_id = s.session_id AND created_at >= checkout_at) AS paid_at
        FROM leaving s
    )
    SELECT traffic_source, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
           count(checkout_at) AS checked_out, count(paid_at) AS paid
    FROM paying GROUP BY ALL
"""


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to the traffic source of the customer's last non-direct click in a 7-day lookback window."""
    shop = Shop(spark, data_dir)
    return sessions.last_touch_attribution(shop.clicks, shop.transactions)


LAST_TOUCH_ATTRIBUTION_SQL = f"""
    WITH {SALES_CTE},
    touches AS (
        SELECT customer_id, ts, arg_max(traffic_source, row_no) AS source
        FROM click_stream WHERE traffic_source <> 'direct' AND ts IS NOT NULL GROUP BY ALL
    )
    SELECT CASE WHEN epoch_us(created_at) - epoch_us(ts) <= 168 * 3600000000 THEN source END AS traffic_source,
           count(*) AS transaction_rows, coalesce(sum(basket_value), 0) AS revenue
    FROM orders ASOF LEFT JOIN touches ON orders.customer_id = touches.customer_id AND created_at >= ts GROUP BY ALL
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with products left in the cart and no purchase."""
    shop = Shop(spark, data_dir)
    return sessions.abandoned_carts(shop.clicks, shop.transactions)


ABANDONED_CARTS_SQL = f"""
    WITH last_words AS (
        SELECT * FROM click_stream
        WHERE event_name IN ('add_to_cart', 'remove_from_cart')
          AND session_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY ts DESC, row_no DESC) = 1
    )
    SELECT session_id, min(customer_id) AS customer_id, count(*) AS products_left, {to_utc("max(ts)")} AS last_added_at
    FROM last_words WHERE event_name = 'add_to_cart' AND session_id NOT IN {_PAID_SESSIONS_SUBQUERY} GROUP BY session_id
"""


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-session view-to-purchase conversion rate for each category pair."""
    shop = Shop(spark, data_dir)
    return sessions.category_conversion(
        shop.clicks, build_line_items(shop.transactions), shop.products, shop.categories
    )


CATEGORY_CONVERSION_SQL = f"""
    WITH {SALES_CTE},
    seen AS (
        SELECT session_id, {try_parse_integer("product_id", "HUGEINT")} AS product_id
        FROM click_stream WHERE event_name = 'view_item'
    ),
    shelved AS (
        SELECT {try_parse_integer("id", "HUGEINT")} AS product_id, cat_level1, cat_level2
        FROM shop_products LEFT JOIN shop_categories USING (category_id)
    ),
    reached AS (
        SELECT DISTINCT session_id, product_id, cat_level1, cat_level2, transaction_id IS NOT NULL AS is_bought
        FROM seen LEFT JOIN shelved USING (product_id) LEFT JOIN items USING (session_id, product_id)
        WHERE session_id IS NOT NULL AND product_id IS NOT NULL
    )
    SELECT cat_level1, cat_level2, count(*) AS viewed, count(*) FILTER (is_bought) AS bought,
           bought / viewed AS conversion
    FROM reached GROUP BY cat_level1, cat_level2
"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event transition counts and probabilities within sessions, including session exits."""
    return sessions.event_transitions(Shop(spark, data_dir).clicks)


EVENT_TRANSITIONS_SQL = """
    WITH steps AS (
        SELECT event_name AS from_event, lead(event_name) OVER (PARTITION BY session_id ORDER BY ts, row_no) AS to_event
        FROM click_stream WHERE session_id IS NOT NULL AND ts IS NOT NULL AND event_name IS NOT NULL
    )
    SELECT from_event, to_event, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability
    FROM steps GROUP BY from_event, to_event
"""


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent search terms, with the number of converting sessions for each."""
    shop = Shop(spark, data_dir)
    return sessions.top_search_terms(shop.clicks, shop.transactions)


TOP_SEARCH_TERMS_SQL = f"""
    SELECT trim(regexp_replace(lower(search_text), '[[:space:]]+', ' ', 'g'), ' ') AS term, count(*) AS searches,
           count(DISTINCT session_id) AS sessions,
           count(DISTINCT session_id) FILTER (session_id IN {_PAID_SESSIONS_SUBQUERY}) AS buying_sessions
    FROM click_stream WHERE event_name = 'search' AND term <> '' GROUP BY term ORDER BY searches DESC, term LIMIT 100
"""


def session_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its customer's profile and order history as of session start to avoid data leakage."""
    shop = Shop(spark, data_dir)
    history = build_session_history(
        shop.clicks, shop.transactions, shop.customers, recent_hours=30 * 24
    )
    return history.withColumnRenamed("recent_spend", "spend_30d")


SESSION_CUSTOMER_HISTORY_SQL = f"""
    WITH {SALES_CTE},
    starts AS (
        SELECT session_id AS visit, min(customer_id) AS visitor, min(ts) AS began
        FROM click_stream WHERE session_id IS NOT NULL GROUP BY session_id
    ),
    ever AS (SELECT DISTINCT customer_id AS visitor, transaction_id FROM shop_transactions),
    known AS (
        SELECT visit, customer_id, created_at, basket_value
        FROM starts JOIN ever USING (visitor) JOIN orders USING (transaction_id) WHERE exported_at < began
        QUALIFY row_number() OVER (PARTITION BY visit, transaction_id ORDER BY {VERSION_ORDER_BY}) = 1
    ),
    profiles AS (
        SELECT customer_id AS visitor, min(birthdate) AS born, min(joined_on) AS since FROM shop_customers GROUP BY ALL
    )
    SELECT starts.visit AS session_id, visitor AS customer_id, {to_utc("began")} AS started_at,
           count(created_at) AS prior_orders, {to_utc("max(created_at)")} AS last_order_at,
           round(coalesce(sum(basket_value), 0), 2) AS prior_spend,
           round(coalesce(sum(basket_value) FILTER (epoch_us(began) - epoch_us(created_at) <= 2592000000000), 0), 2)
               AS spend_30d,
           ({to_shop_time("began")}::DATE - born)::INTEGER AS age_days,
           ({to_shop_time("began")}::DATE - since)::INTEGER AS tenure_days
    FROM starts LEFT JOIN profiles USING (visitor)
    LEFT JOIN known ON known.visit = starts.visit AND known.customer_id = visitor AND created_at < began
    GROUP BY starts.visit, visitor, began, born, since
"""
