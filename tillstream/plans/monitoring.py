"""Monitoring reports: daily sales anomalies, clickstream drift and A/B test results."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.anomalies import detect_daily_anomalies
from tillstream.operators.drift import compute_click_drift
from tillstream.operators.experiments import (
    compute_experiment_results,
    build_experiment_sessions,
)
from tillstream.operators.messages import parse_events
from tillstream.operators.revenue import compute_daily_department_revenue
from tillstream.plans.inputs import load_items_and_category_lookup
from tillstream.plans.revenue import DAILY_SALES_TREND_SQL
from tillstream.plans.sql import (
    EVENTS_CTE,
    VERSION_ORDER_BY,
    SALES_CTE,
    number,
    to_shop_time,
    to_utc,
)
from tillstream.sources.shop import Shop


def sales_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in daily department revenue relative to the same weekday in the previous 12 weeks."""
    return detect_daily_anomalies(
        compute_daily_department_revenue(
            *load_items_and_category_lookup(Shop(spark, data_dir))
        )
    )


SALES_ANOMALY_DAYS_SQL = f"""
    WITH days AS (SELECT cat_level1, sales_date, round(revenue * 100) AS cents FROM ({DAILY_SALES_TREND_SQL})),
    judged AS (
        SELECT d.*, median(e.cents) AS middle, mad(e.cents) AS distance
        FROM days d JOIN days e ON d.cat_level1 IS NOT DISTINCT FROM e.cat_level1
        WHERE d.sales_date - e.sales_date BETWEEN 7 AND 84 AND (d.sales_date - e.sales_date) % 7 = 0
        GROUP BY ALL HAVING count(*) = 12
    )
    SELECT cat_level1, sales_date, cents / 100 AS revenue, middle / 100 AS expected, distance / 100 AS spread,
           CASE WHEN distance = 0 THEN NULL WHEN cents > middle + 5 * distance THEN 'spike'
                WHEN cents < middle - 5 * distance THEN 'drop' ELSE 'normal' END AS flag
    FROM judged
"""


def click_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of live clicks from the historical baseline to signal when retraining is due."""
    shop = Shop(spark, data_dir)
    return compute_click_drift(shop.clicks, parse_events(shop.messages))


CLICK_DRIFT_REPORT_SQL = f"""
    WITH {EVENTS_CTE},
    sides AS (
        SELECT NULL::DATE AS live_date, [event_name, traffic_source, quantity, dwell_min] AS texts FROM click_stream
        UNION ALL
        SELECT {to_shop_time(to_utc("timestamp"))}::DATE,
               [payload['event_name'], payload['traffic_source'], payload['quantity'], payload['dwell_min']]
        FROM payloads WHERE payload IS NOT NULL
    ),
    cells AS (
        SELECT *, CASE WHEN feature = 'dwell_min' AND isfinite({number("cell")}) THEN {number("cell")} END AS amount
        FROM (SELECT live_date, unnest(['event_name', 'traffic_source', 'quantity', 'dwell_min']) AS feature,
                     unnest(texts) AS cell FROM sides)
    ),
    deciles AS (
        SELECT [amounts[ceil(k * len(amounts) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT list(amount ORDER BY amount) AS amounts FROM cells WHERE live_date IS NULL AND amount IS NOT NULL)
    ),
    counts AS (
        SELECT live_date, feature, count(*) AS n,
               CASE WHEN amount IS NOT NULL THEN len([cut FOR cut IN cuts IF cut < amount])::VARCHAR
                    WHEN feature = 'dwell_min' THEN '' ELSE coalesce(cell, '') END AS bin
        FROM cells, deciles GROUP BY ALL
    ),
    both_sides AS (
        SELECT live_date, feature, bin, sum(live) AS live, sum(past) AS past FROM (
            SELECT live_date, feature, bin, n AS live, 0 AS past FROM counts WHERE live_date IS NOT NULL
            UNION ALL
            SELECT d.live_date, feature, bin, 0, n FROM counts c, (SELECT DISTINCT live_date FROM counts) d
            WHERE c.live_date IS NULL AND d.live_date IS NOT NULL
        ) GROUP BY ALL
    ),
    shares AS (
        SELECT *, (live + 0.5)::DOUBLE / sum(live + 0.5) OVER w AS p, (past + 0.5)::DOUBLE / sum(past + 0.5) OVER w AS q
        FROM both_sides WINDOW w AS (PARTITION BY live_date, feature)
    )
    SELECT live_date, feature, sum(live)::BIGINT AS messages, count(*) AS bins,
           CASE WHEN sum(past) > 0 THEN sum((p - q) * ln(p / q)) END AS drift
    FROM shares GROUP BY ALL
"""


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and revenue per session for each A/B group, with z-scores against the control."""
    shop = Shop(spark, data_dir)
    return compute_experiment_results(
        build_experiment_sessions(parse_events(shop.messages), shop.transactions)
    )


AB_TEST_RESULTS_SQL = f"""
    WITH {EVENTS_CTE}, {SALES_CTE},
    entered AS (
        SELECT payload['session_id'] AS session, payload['ab_group'] AS ab_group, event_time FROM events
        WHERE event_time IS NOT NULL AND session <> '' AND ab_group <> ''
        QUALIFY row_number() OVER (PARTITION BY session ORDER BY event_time, partition, "offset") = 1
    ),
    latest AS (
        FROM orders
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {VERSION_ORDER_BY}, session_id DESC NULLS LAST) = 1
    ),
    outcomes AS (
        SELECT session, ab_group, (count(transaction_id) > 0)::INTEGER AS bought,
               round(coalesce(sum(basket_value), 0), 2) AS paid
        FROM entered LEFT JOIN latest ON session_id::VARCHAR = session AND {to_utc("created_at")} >= event_time
        GROUP BY ALL
    ),
    arms AS (
        SELECT ab_group, count(*) AS sessions, sum(bought)::BIGINT AS buyers, avg(bought) AS conversion,
               avg(paid) AS mean_revenue, var_samp(bought) / count(*) AS v, var_samp(paid) / count(*) AS w
        FROM outcomes GROUP BY ab_group
    )
    SELECT a.* EXCLUDE (v, w), (a.conversion - c.conversion) / nullif(sqrt(a.v + c.v), 0) AS conversion_z,
           (a.mean_revenue - c.mean_revenue) / nullif(sqrt(a.w + c.w), 0) AS revenue_z
    FROM arms a LEFT JOIN (FROM arms ORDER BY ab_group LIMIT 1) c ON a.ab_group <> c.ab_group
"""
