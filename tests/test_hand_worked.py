"""Test report edge cases on small inputs against hand-calculated results."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.build import make_arrow_table, at, basket, make_message
from tests.compare import assert_rows_equal
from tillstream.plans import all_queries
from tillstream.sources.shop import SCHEMAS

HOUR = 3600
CATALOG = {
    "shop_categories": [("t", "Home", "Tea"), ("r", "Garden", "Rakes")],
    "shop_products": [("1", "t"), ("2", "t"), ("3", "r")],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query against the test catalog and the given rows."""

    def run_query(name, clicks=(), orders=(), **tables):
        tables = CATALOG | tables
        tables["click_stream"] = [
            {"row_no": index} | row for index, row in enumerate(clicks)
        ]
        tables["shop_transactions"] = [
            {"transaction_id": index} | row for index, row in enumerate(orders)
        ]
        for table in SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                tmp_path / f"{table}.parquet",
            )
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def make_click(session_id, event_name, seconds=None, **overrides):
    return {
        "session_id": session_id,
        "event_name": event_name,
        "ts": None if seconds is None else at(seconds),
    } | overrides


def order(timestamp=None, price=None, product=1, customer=None, **overrides):
    created_at = None if timestamp is None else at(timestamp)
    row = {
        "created_at": created_at,
        "customer_id": customer,
        "product_metadata": basket((product, 1, price)),
    }
    return row | {"exported_at": at(0)} | overrides


def test_session_features(run):
    clicks = [
        make_click(
            1, "view_item", None, traffic_source="ads", customer_id=9, product_id="7"
        ),
        make_click(1, "search", 10, customer_id=4),
        make_click(1, "view_item", 10, traffic_source="email", product_id="07"),
        make_click(1, "View_Item", 11.9999),
        make_click(2, "add_promo", None, traffic_source="ads"),
        make_click(None, "home", 1),
    ]
    expected = [(1, 4, None, at(10), 1999, 4, 2, 1, 0, 0, 2, True)]
    expected += [(2, None, "ads", None, None, 1, 0, 0, 0, 1, 0, False)]
    assert_rows_equal(
        run("session_features", clicks, [order(session_id=1)] * 2), expected
    )


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(run):
    steps = ("checkout", "add_to_cart", "view_item")
    step_times = {1: (5, 5, 5), 2: (6, 4, 5), 3: (7, 6, 5)}
    clicks = [
        make_click(session, *step)
        for session in step_times
        for step in zip(steps, step_times[session], strict=True)
    ]
    orders = [
        order(5, session_id=1),
        order(9, session_id=2),
        order(6.999999, session_id=3),
    ]
    assert_rows_equal(
        run("conversion_funnel", [*clicks, make_click(4, "home", 1)], orders),
        [(None, 4, 3, 2, 2, 1)],
    )


def test_attribution_window_is_exactly_168_hours(run):
    sources = [(0, "social"), (0, "ads"), (1, "direct"), (2, None)]
    clicks = [
        make_click(1, "home", second, customer_id=7, traffic_source=source)
        for second, source in sources
    ]
    prices_by_time = {0: 1.0, 168 * HOUR: 2.0, 168 * HOUR + 1e-6: 4.0, -1: 8.0}
    orders = [order(ts, price, customer=7) for ts, price in prices_by_time.items()] + [
        order(5, 16.0, customer=8)
    ]
    assert_rows_equal(
        run("last_touch_attribution", clicks, orders),
        [("ads", 2, 3.0), (None, 3, 28.0)],
    )


def test_cart_is_abandoned_unless_emptied_or_paid(run):
    clicks = [
        make_click(1, "remove_from_cart", 5, product_id="1"),
        make_click(1, "add_to_cart", 5, product_id="1", customer_id=8),
        make_click(1, "add_to_cart", 6, product_id="01"),
        make_click(1, "checkout", 7),
        make_click(2, "remove_from_cart", 6, product_id="1"),
        make_click(2, "add_to_cart", 5, product_id="1"),
        make_click(3, "add_to_cart", 5, product_id="1"),
    ]
    assert_rows_equal(
        run("abandoned_carts", clicks, [order(session_id=3)]), [(1, 8, 2, at(6))]
    )


def test_category_conversion_counts_product_ids_of_any_length(run):
    products = [("1", "t"), ("001", "t"), ("+3000000000", "r")]
    viewed_ids = ["1", " 01", "3000000000", "9" * 40, "x1"]
    clicks = [
        make_click(1, "view_item", product_id=raw_id) for raw_id in viewed_ids
    ] + [make_click(2, "view_item", product_id="1")]
    expected = [
        ("Home", "Tea", 2, 1, 0.5),
        ("Garden", "Rakes", 1, 0, 0.0),
        (None, None, 1, 0, 0.0),
    ]
    assert_rows_equal(
        run(
            "category_conversion", clicks, [order(session_id=1)], shop_products=products
        ),
        expected,
    )


def test_transitions_order_late_clicks_by_event_time(run):
    clicks = [
        make_click(1, "b", 2),
        make_click(1, "a", 2),
        make_click(1, "a", 1),
        make_click(1, None, 1.5),
        make_click(2, "a", 1),
    ]
    expected = [("a", "b", 1, 1 / 3), ("a", None, 2, 2 / 3), ("b", "a", 1, 1.0)]
    assert_rows_equal(run("event_transitions", clicks), expected)


def test_search_terms_ignore_case_and_whitespace_but_not_accents(run):
    searches = [
        (1, " THÉ\t vert"),
        (1, "thé vert"),
        (None, "Thé vert\n"),
        (2, "the vert"),
        (2, " \t"),
    ]
    clicks = [
        make_click(session, "search", search_text=text) for session, text in searches
    ]
    assert_rows_equal(
        run("top_search_terms", clicks, [order(session_id=1)]),
        [("thé vert", 3, 1, 1), ("the vert", 1, 1, 0)],
    )


def test_sales_by_hour_merges_repeated_dst_hour(run):
    orders = [
        order("2024-04-06 15:30", 2.0),
        order("2024-04-06 16:30", 3.0),
        order("2024-04-07 14:00"),
        order(),
    ]
    assert_rows_equal(
        run("sales_by_hour", orders=orders), [(7, 2, 2, 2, 5.0), (1, 0, 1, 1, None)]
    )


def test_promo_code_results_ignore_case_and_null_basket_values(run):
    orders = [
        order(0, 10.0, customer=1, promo_code=" tea", promo_amount=1.0),
        order(0, 20.0, customer=1, promo_code="Tea "),
        order(0, None, promo_code="TEA", promo_amount=2.0),
        order(0, None, customer=2, promo_code=" "),
    ]
    expected = [("TEA", 3, 1, 30.0, 15.0, 3.0), (None, 1, 1, None, None, 0.0)]
    assert_rows_equal(run("promo_code_results", orders=orders), expected)


def test_map_grid_floors_negative_coordinates(run):
    points = [
        (-0.01, -0.25),
        (-0.25, -0.01),
        (90.0, -180.0),
        (0.0, 0.1),
        (0.0, 0.0),
        (144.9, -37.8),
        (math.nan, 1.0),
    ]
    orders = [
        order(0, 2.0, customer=1, ship_lat=lat, ship_lon=lon) for lat, lon in points
    ]
    assert_rows_equal(
        run("sales_map_grid", orders=orders),
        [(-1, -1, 2, 1, 4.0), (360, -720, 1, 1, 2.0), (0, 0, 1, 1, 2.0)],
    )


def test_tied_customers_get_the_same_rfm_scores(run):
    purchases = [
        (1, "01", 0.1),
        (1, "10", 0.2),
        (2, "10", 0.3),
        (3, "05", 0.3),
        (4, "01", 7.0),
    ]
    orders = [
        order(f"2024-06-{day}", price, customer=customer)
        for customer, day, price in purchases
    ]
    expected = [
        (1, 0, 2, 0.3, 3, 4, 1, "341"),
        (2, 0, 1, 0.3, 3, 1, 1, "311"),
        (3, 5, 1, 0.3, 2, 1, 1, "211"),
        (4, 9, 1, 7.0, 1, 1, 4, "114"),
    ]
    assert_rows_equal(run("customer_rfm_segments", orders=orders), expected)


def test_cohort_months_use_shop_timezone(run):
    purchases = [
        (1, "2023-12-31 12:59", 1.0),
        (2, "2023-12-01", 2.0),
        (1, "2024-02-10", None),
    ]
    purchases += [(3, "2023-12-31 13:00", 4.0)]
    orders = [order(ts, price, customer=customer) for customer, ts, price in purchases]
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    expected = [
        (december, 0, 2, 1.0, 3.0),
        (december, 2, 1, 0.5, 0.0),
        (january, 0, 1, 1.0, 4.0),
    ]
    assert_rows_equal(run("cohort_retention", orders=orders), expected)


def test_dimension_key_audit_detects_each_issue_type(run):
    products = [("7", "1"), (" +007", "01"), ("7a", None), (None, "1")]
    categories = [("1",), ("1",), (None,), (None,)]
    orders = [order(product=7), order(product=8), order(product=8), order(product=None)]
    expected = [
        ("product_id_unreadable", "7a", 1),
        ("product_id_unreadable", None, 1),
        ("product_id_repeated", "7", 2),
        ("category_id_repeated", "1", 2),
        ("category_missing", "01", 1),
        ("category_missing", None, 1),
        ("product_missing", "8", 2),
        ("product_missing", None, 1),
    ]
    assert_rows_equal(
        run(
            "dimension_key_audit",
            orders=orders,
            shop_products=products,
            shop_categories=categories,
        ),
        expected,
    )


def test_top_products_break_rounded_revenue_ties_by_id(run):
    orders = [
        order(0, 5.004, 2),
        order(0, 5.0, 1),
        *(order(0, 1.0, unknown_id) for unknown_id in range(10, 21)),
    ]
    expected = [("Home", "Tea", 1, 1, 1, 5.0), ("Home", "Tea", 2, 2, 1, 5.004)]
    expected += [(None, None, rank, 9 + rank, 1, 1.0) for rank in range(1, 11)]
    assert_rows_equal(run("top_products_per_category", orders=orders), expected)


def test_previous_rank_is_null_after_month_without_sales(run):
    sales = [("01", 1, 5.0), ("01", 3, 9.0), ("02", 1, 2.0), ("04", 1, 3.0)]
    orders = [
        order(f"2024-{month}-15", price, product) for month, product, price in sales
    ]
    expected = [
        (date(2024, 1, 1), 1, "Garden", "Rakes", 9.0, None, None),
        (date(2024, 1, 1), 2, "Home", "Tea", 5.0, None, None),
        (date(2024, 2, 1), 1, "Home", "Tea", 2.0, 2, 5.0),
        (date(2024, 4, 1), 1, "Home", "Tea", 3.0, None, None),
    ]
    assert_rows_equal(run("monthly_top_categories", orders=orders), expected)


def test_daily_trend_fills_date_gaps_and_resets_month_to_date_total(run):
    trend = run(
        "daily_sales_trend",
        orders=[order("2024-01-30", 420.0), order("2024-02-06", 7.0)],
    )
    daily_metrics = [
        (420.0, 420.0, 420.0),
        (0.0, 210.0, 420.0),
        *((0.0, 420 / n, 0.0) for n in range(3, 8)),
        (7.0, 1.0, 7.0),
    ]
    assert_rows_equal(
        trend,
        [
            ("Home", date(2024, 1, 30) + timedelta(n), *metrics)
            for n, metrics in enumerate(daily_metrics)
        ],
    )


def test_customer_with_multiple_regions_is_counted_once(run):
    customers = [
        {"customer_id": 1, "home_region": region}
        for region in ("north", "South", None, "South")
    ]
    orders = [
        order(0, 3.0, 1, 1),
        order(0, 1.0, 3, 1),
        order(0, 2.0, 1, 5),
        order(0, -2.0, 3),
    ]
    expected = [("South", "Home", 1, 3.0, 0.75), ("South", "Garden", 1, 1.0, 0.25)]
    expected += [(None, "Home", 1, 2.0, None), (None, "Garden", 0, -2.0, None)]
    assert_rows_equal(
        run("region_category_revenue", orders=orders, shop_customers=customers),
        expected,
    )


def test_partition_health_counts_messages_over_60s_late_or_out_of_order(run):
    payloads = {3: {"ts": 940}, 4: {"ts": 940}, 7: {"ts": 939}, 8: {}, 9: "[]"}
    messages = [
        make_message(offset, payload, recorded=1000)
        for offset, payload in payloads.items()
    ]
    health = run(
        "topic_partition_health",
        topic_messages=[*messages, make_message(0, {"ts": 5}, 1, recorded=5)],
    )
    assert_rows_equal(
        health, [(0, 5, 3, 9, 2, 1, 2, 1, 1), (1, 1, 0, 0, 0, 0, 0, 0, 0)]
    )


def test_column_first_seen_time_includes_null_values(run):
    payloads = [{"a": None}, '{"a": "x", "a": ""}', {"a": 1, "A": "y"}, None]
    messages = [
        make_message(offset, payload, recorded=offset)
        for offset, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        run("messages_to_columns", topic_messages=messages),
        [("a", 1, 1, 2, at(0)), ("A", 1, 0, 3, at(2))],
    )


def test_customer_history_uses_only_orders_exported_before_session(run):
    orders = [
        order(10, 1.0, customer=7, exported_at=at(20)),
        order(30, 2.0, customer=7, exported_at=at(40), transaction_id=9),
        order(30, 4.0, customer=8, exported_at=at(60), transaction_id=9),
    ]
    lookback_seconds = 720 * HOUR
    expected = [
        (7, at(20), 0, None, 0.0, 0.0),
        (7, at(21), 1, at(10), 1.0, 1.0),
        *((7, at(second), 2, at(30), 3.0, 3.0) for second in range(41, 61)),
        (7, at(61), 1, at(10), 1.0, 1.0),
        (8, at(60), 0, None, 0.0, 0.0),
        (8, at(30 + lookback_seconds), 1, at(30), 4.0, 4.0),
        (8, at(31 + lookback_seconds), 1, at(30), 4.0, 0.0),
        (8, None, 0, None, 0.0, 0.0),
        (None, at(99), 0, None, 0.0, 0.0),
    ]
    clicks = [
        {"session_id": n, "customer_id": row[0], "ts": row[1]}
        for n, row in enumerate(expected)
    ]
    dates = [(date(1969, 12, 22), None), (date(1969, 12, 30), date(1970, 1, 3))]
    customers = [
        {"customer_id": 7, "birthdate": birthdate, "joined_on": joined_on}
        for birthdate, joined_on in dates
    ]
    history = run("session_customer_history", clicks, orders, shop_customers=customers)
    assert_rows_equal(
        history,
        [
            (n, *row, *((10, -2) if row[0] == 7 else (None, None)))
            for n, row in enumerate(expected)
        ],
    )


def test_drift_includes_bins_from_live_and_baseline_data(run):
    clicks = [
        make_click(1, name, dwell_min=dwell)
        for name, dwell in (("home", "1"), ("home", "2"), ("search", "nan"))
    ]
    messages = [
        make_message(0, {"event_name": "scroll", "dwell_min": "2"}, recorded=0),
        make_message(1, "oops", recorded=0),
    ]

    def compute_psi(live_shares, baseline_shares):
        return sum(
            (p - q) * math.log(p / q)
            for p, q in zip(live_shares, baseline_shares, strict=True)
        )

    expected = [
        (
            "event_name",
            3,
            compute_psi((0.2, 0.2, 0.6), (2.5 / 4.5, 1.5 / 4.5, 0.5 / 4.5)),
        ),
        ("dwell_min", 3, compute_psi((0.2, 0.6, 0.2), (1 / 3,) * 3)),
        ("traffic_source", 1, 0.0),
        ("quantity", 1, 0.0),
    ]
    day = date(1970, 1, 1)
    report = run("click_drift_report", clicks, topic_messages=messages)
    assert_rows_equal(
        report, [(day, feature, 1, bins, drift) for feature, bins, drift in expected]
    )
    assert_rows_equal(
        run("click_drift_report", topic_messages=messages),
        [(day, row[0], 1, 1, None) for row in expected],
    )


def test_ab_session_keeps_first_assigned_group(run):
    assignments = [
        ("1", "A", 10),
        ("1", "B", 11),
        ("2", "A", 10),
        ("3", "B", 10),
        ("4", "B", 10),
        ("04", "C", 10),
    ]
    messages = [
        make_message(n, {"session_id": id_, "ab_group": arm, "ts": ts})
        for n, (id_, arm, ts) in enumerate(assignments)
    ]
    orders = [
        order(10, 4.0, session_id=1),
        order(9, 50.0, session_id=2),
        order(20, 5.0, session_id=3),
        order(20, 99.0, session_id=4, transaction_id=9),
        order(20, 5.0, session_id=4, transaction_id=9, exported_at=at(1)),
    ]
    expected = [
        ("A", 2, 1, 0.5, 2.0, None, None),
        ("B", 2, 2, 1.0, 5.0, 1.0, 1.5),
        ("C", 1, 0, 0.0, 0.0, None, None),
    ]
    assert_rows_equal(
        run("ab_test_results", orders=orders, topic_messages=messages), expected
    )


def test_deviation_exactly_at_anomaly_threshold_is_normal(run):
    start_date = date(2024, 1, 1)
    prices = {
        week * 7 + day: 10.1 + 0.2 * (week % 2)
        for week in range(12)
        for day in range(3)
    }
    prices |= {84: 10.7, 85: 10.71, 86: 9.69, 87: 1.0}
    orders = [
        order(str(start_date + timedelta(day)), price) for day, price in prices.items()
    ]
    daily_metrics = [
        (10.7, 10.2, 0.1, "normal"),
        (10.71, 10.2, 0.1, "spike"),
        (9.69, 10.2, 0.1, "drop"),
    ]
    daily_metrics += [(1.0, 0.0, 0.0, None)]
    expected = [
        ("Home", start_date + timedelta(84 + n), *metrics)
        for n, metrics in enumerate(daily_metrics)
    ]
    assert_rows_equal(run("sales_anomaly_days", orders=orders), expected)
