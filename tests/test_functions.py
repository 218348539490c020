"""Edge-case tests for column expressions. The malformed JSON is synthetic test data."""

import itertools
import math
import time
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.build import at, basket, make_df
from tests.compare import assert_rows_equal, collect_rows
from tillstream.functions import clock
from tillstream.functions.baskets import basket_value, parse_basket
from tillstream.functions.columns import integer_divide
from tillstream.functions.money import share_of
from tillstream.functions.payloads import epoch_time, numeric_sum, parse_payload
from tillstream.functions.text import (
    as_integer,
    as_number,
    as_plain_decimal,
    search_term,
)

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def assert_column_function(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    input_df = make_df(
        spark, f"x {input_type}", [(value,) for value in expected]
    ).repartition(1)
    assert_rows_equal(
        input_df.select("x", column_fn(F.col("x")).alias("y")), expected.items()
    )


def test_as_number_matches_python_float_parsing(spark):
    def try_parse_float(text):
        try:
            return float(text)
        except ValueError:
            return None

    short_strings = {
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("10_.e-+ d", repeat=length)
    }
    inf_nan_variants = {
        sign + word
        for sign in ("", "+", "-", "--")
        for word in ("inf", "INFINITY", "NaN", "infin", "nano")
    }
    edge_cases = {
        "0x1p3",
        "1,5",
        "3f",
        "1e999",
        "1\n",
        "\u00a01.5\u2003",
        "1\x00",
        "true",
        "9" * 50_000,
        "1_" * 50_000,
    }
    assert_column_function(
        spark,
        as_number,
        {
            text: try_parse_float(text)
            for text in short_strings | inf_nan_variants | edge_cases
        },
    )


def test_parses_integer_keys(spark):
    invalid_cases = dict.fromkeys(
        ["", "7.0", "SKU-7", "1e3", "1 2", "٧", "\x017", "2147483648", None]
    )
    assert_column_function(
        spark,
        as_integer,
        {"007": 7, " +7\t": 7, "-3": -3, "-2147483648": -(2**31), **invalid_cases},
    )
    assert_column_function(
        spark,
        as_plain_decimal,
        {
            " +007 ": "7",
            "-00": "0",
            "-010": "-10",
            "0" + "9" * 50: "9" * 50,
            "x1": None,
        },
    )


def test_normalizes_search_terms(spark):
    assert_column_function(
        spark,
        search_term,
        {
            " Tea \t\n POT ": "tea pot",
            "CRÈME": "crème",
            "a\u00a0b": "a\u00a0b",
            " \t": None,
        },
    )


def test_parse_basket_nulls_only_invalid_fields(spark):
    def make_item(product_id=None, quantity=None, item_price=None):
        return {
            "product_id": product_id,
            "quantity": quantity,
            "item_price": item_price,
        }

    expected = {
        "[{'product_id': 2, 'quantity': 3, 'item_price': 5}]": [make_item(2, 3, 5.0)],
        '{"item_price": 7, "product_id": 3, "gift": {"quantity": 9}}': [
            make_item(3, None, 7.0)
        ],
        '[{"product_id": 4294967296, "quantity": "2", "item_price": "NaN"}, {"quantity": 1}]': [
            make_item(),
            make_item(None, 1),
        ],
        '[{"product_id": [1], "Quantity": 1, "item_price": 1e2}]': [
            make_item(None, None, 100.0)
        ],
        "[]": [],
        **dict.fromkeys(['[{"product_id": 1}, {"product_id": 2', "oops", "", None]),
    }
    assert_column_function(spark, parse_basket, expected)


def test_basket_value_skips_null_revenues(spark):
    expected = {
        basket((1, 2, 10), (2, None, 5), (3, -1, 4)): 16.0,
        basket((1, None, 5)): None,
        "[]": None,
    }
    assert_column_function(
        spark, lambda text: basket_value(parse_basket(text)), expected
    )


def test_parse_payload_stringifies_values_and_keeps_last_duplicate_key(spark):
    expected = {
        '{"a": 1.50, "b": {"c": [1, true]}, "d": null, "e": " x "}': [
            ("a", "1.5"),
            ("b", '{"c":[1,true]}'),
            ("d", None),
            ("e", " x "),
        ],
        '{"a": "1", "A": "2", "a": "3", "a": null}': [("A", "2"), ("a", None)],
        "{'a': 'b'}": [("a", "b")],
        "{}": [],
        **dict.fromkeys(
            ['{"a": "cut', '[{"a": 1}]', '{"a": NaN}', "7", "null", "", None]
        ),
    }
    assert_column_function(spark, parse_payload, expected)


def test_epoch_time_parses_seconds_and_returns_null_for_invalid_input(spark):
    expected = {
        "1700000000": at(1_700_000_000),
        " +1.9 ": at(1),
        "-1.9": at(-1),
        "1700000000.99999999999999999999": at(1_700_000_000),
        "1.7000000005E9": at(1_700_000_000),
        "253402300799": at("9999-12-31 23:59:59"),
        "-62135596800": at("0001-01-01"),
        **dict.fromkeys(
            [
                "253402300800",
                "-62135596801",
                "1700000000000",
                "9" * 40,
                "1.0E300",
                "soon",
                "",
                None,
            ]
        ),
    }
    assert_column_function(spark, epoch_time, expected)


def test_numeric_sum(spark):
    expected = {
        '{"a": "0.75", "b": 0.5, "c": "x", "d": null, "e": true, "f": [1], "ts": 99}': 1.25,
        '{"a": "5", "a": "1_000"}': 1000.0,
        '{"a": "inf", "b": "-inf"}': math.nan,
        "{}": 0.0,
        "oops": None,
    }
    assert_column_function(
        spark, lambda text: numeric_sum(parse_payload(text), ["ts"]), expected
    )


def test_shop_local_time_handles_daylight_saving(spark):
    hours = {
        "2024-10-05 15:59:59": 1,
        "2024-10-05 16:00": 3,
        "2024-04-06 15:30": 2,
        "2024-04-06 16:30": 2,
    }
    assert_column_function(
        spark,
        clock.shop_hour,
        {at(ts): hour for ts, hour in hours.items()},
        "timestamp",
    )

    days = {
        "2024-10-31 12:59:59": date(2024, 10, 31),
        "2024-10-31 13:00": date(2024, 11, 1),
    }
    days["1969-12-31 13:59:59.5"] = date(1969, 12, 31)
    assert_column_function(
        spark, clock.shop_date, {at(ts): day for ts, day in days.items()}, "timestamp"
    )
    assert_column_function(
        spark,
        clock.shop_month,
        {at(ts): day.replace(day=1) for ts, day in days.items()},
        "timestamp",
    )
    assert_column_function(
        spark,
        clock.shop_weekday,
        {at(ts): day.isoweekday() for ts, day in days.items()},
        "timestamp",
    )


def test_share_of_returns_null_for_near_zero_or_null_total(spark):
    assert_column_function(
        spark,
        lambda total: share_of(F.lit(1.0), total),
        {4.0: 0.25, -2.0: -0.5, 1e-12: None, None: None},
        "double",
    )


def test_integer_divide_is_exact_beyond_double_precision(spark):
    assert collect_rows(
        spark.range(1).select(integer_divide(F.lit(2**63 - 1), 3))
    ) == [((2**63 - 1) // 3,)]


def test_parse_payload_deduplicates_keys_quickly_in_large_payload(spark):
    entries = ", ".join(f'"k{i}": {i}' for i in range(50_000))
    df = make_df(spark, "text string", [(f'{{{entries}, "k0": "last"}}',)])
    start = time.perf_counter()
    [(payload,)] = collect_rows(df.select(parse_payload(F.col("text"))))
    assert time.perf_counter() - start < 20
    assert payload == [*((f"k{i}", str(i)) for i in range(1, 50_000)), ("k0", "last")]
