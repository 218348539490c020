"""Generate a small shop dataset dense in ties, nulls, duplicates, boundary values and malformed text.

All data is synthetic, including the email addresses and corrupted JSON. Values are sampled from
low-cardinality pools, and timestamps from a coarse grid, so that every kind of collision occurs.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.build import make_arrow_table, at, basket, make_message

# 03:00 on 6 October 2024 in Melbourne, the start of daylight saving time.
_DST_START_EPOCH_S = 1_728_144_000
_DAY_S = 86_400

_EVENTS = (
    ["view_item"] * 4
    + ["add_to_cart"] * 4
    + ["remove_from_cart", "checkout", "search", "Checkout", "add_promo"]
)
_NUMERIC_STRINGS = [
    "0.25",
    "0.5",
    "1",
    "1.5",
    " 2. ",
    "60",
    "61",
    "-0.5",
    "1_000",
    "nan",
    "inf",
    "-inf",
    "2d",
    "1,5",
    "",
]
_MALFORMED_BASKETS = [
    None,
    "",
    " \t",
    "[]",
    "no basket",
    '[{"product_id": 1, "quantity": 2, "item_price": 3.5}, {"product_id": 2, "quan',
    '{"product_id": 3, "quantity": 1, "item_price": 7}',
    "[{'product_id': 2, 'quantity': 3, 'item_price': 5}]",
    '[{"product_id": 1, "quantity": "2", "item_price": "NaN"}]',
    '[{"product_id": 99999999999, "quantity": 1.5, "item_price": 2}, {}]',
    '[{"product_id": {"product_id": 4}, "Quantity": 1, "item_price": 2}]',
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "timed out",
    "[1]",
    "7",
    "{}",
    '{"ts": 17',
    '{"a": "5", "a": null, "ts": 1, "ts": 2}',
]


def _random_epoch_seconds(rng: Random) -> int:
    day_offset = rng.choice([0, 0, 0, 0, 1, 7, -7, -40, -100, 20])
    return (
        _DST_START_EPOCH_S
        + day_offset * _DAY_S
        + rng.randint(-4, 4) * 900
        + rng.choice([0, 0, 0, 1])
    )


def _inject_nulls(rng: Random, row: dict, *required_columns: str) -> dict:
    return {
        name: value
        for name, value in row.items()
        if name in required_columns or rng.random() > 0.07
    }


def _random_transaction(rng: Random) -> dict:
    items = [
        (
            rng.randint(1, 14),
            rng.choice([1, 1, 1, 2, 3, 0, -1]),
            rng.choice([0, 2.5, 2.5, 10, 19.75]),
        )
        for _ in range(rng.randint(1, 4))
    ]
    row = {
        "transaction_id": rng.randint(1, 160),
        "created_at": at(_random_epoch_seconds(rng)),
        "customer_id": rng.choice([1001, 1001, rng.randint(-2, 30)]),
        "session_id": rng.randint(1, 16),
        "product_metadata": (
            basket(*items) if rng.random() < 0.8 else rng.choice(_MALFORMED_BASKETS)
        ),
        "promo_code": rng.choice(["HELLO", " hello ", "", " ", "été"]),
        "promo_amount": 2.0,
        "shipment_fee": 5.0,
        "total_amount": sum(q * p for _, q, p in items)
        + rng.choice([3, 3, 3.004, 3.01, math.nan, math.inf]),
        "ship_lat": rng.choice([-37.8, -37.75, 0, 90, 144.9, math.nan]),
        "ship_lon": rng.choice([144.9, 0, -180, -0.1, 181]),
        "exported_at": at(_DST_START_EPOCH_S + rng.randint(21, 26) * _DAY_S),
    }
    return _inject_nulls(rng, row, "transaction_id", "exported_at")


def _random_click(rng: Random) -> dict:
    row = {
        "event_id": f"e{rng.randint(1, 200)}",
        "session_id": rng.choice([7, rng.randint(1, 30), rng.randint(1, 30)]),
        "customer_id": rng.choice([1001, rng.randint(-2, 30)]),
        "event_name": rng.choice(_EVENTS),
        "traffic_source": rng.choice(["direct", "ads", "email", "Direct"]),
        "product_id": rng.choice(
            [str(rng.randint(1, 14))] * 5 + ["007", " 2", "SKU-1", ""]
        ),
        "quantity": rng.choice(["1", "2", "0", "007", "1234567890", "x", ""]),
        "search_text": rng.choice(
            ["Tea  pot", " tea\tpot ", "CRÈME", "crème", " ", 'a "b"\\\n🎁', "42"]
        ),
        "dwell_min": rng.choice(_NUMERIC_STRINGS),
    }
    return _inject_nulls(rng, row)


def _random_message(rng: Random, index: int) -> dict:
    epoch_s = _random_epoch_seconds(rng)
    edge_case_timestamps = [
        f" +{epoch_s}.9 ",
        epoch_s + 0.5,
        epoch_s * 1000,
        0,
        -1.5,
        "soon",
        "",
        None,
    ]
    payload = {name: str(value) for name, value in _random_click(rng).items()}
    payload["ts"] = epoch_s if rng.random() < 0.8 else rng.choice(edge_case_timestamps)
    if index % 3:
        payload["ab_group"] = ("A", "B", "a", "")[index % 4]
    if rng.random() < 0.1:
        payload |= {
            "app.version": "2.5",
            "TS": 3,
            "größe": {"w": [1, "x"]},
            "flag": True,
            "partition": "x",
            "": None,
        }
    body = (
        json.dumps(payload) if rng.random() < 0.9 else rng.choice(_MALFORMED_PAYLOADS)
    )
    partition = rng.choice([0, 0, 1, 5])
    return make_message(
        partition * 2**32 + 3 * index,
        body,
        partition,
        epoch_s + rng.choice([0.5, 60, 60.9, 61, -5]),
    )


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all shop tables to the output directory as Parquet."""
    rng = Random(seed)
    transactions = [_random_transaction(rng) for _ in range(260)]
    emails = [
        "",
        " ",
        *(
            f"{name}@shop.example"
            for name in ("a", " A", "b", "c", "d", "e", "f", "g", "h", "i")
        ),
    ]
    tables = {
        "shop_categories": [
            ("1", "Home", "Kitchen"),
            ("1", "Home", "Kitchen"),
            ("01", "Home", "kitchen "),
            ("2", "Home", None),
            ("2", "Garden", "Tools"),
            ("3", None, "Tools"),
            ("4", "Ästhetik", "🎨"),
            ("5", "Unsold", "Unsold"),
            (None, "Unsorted", "Unsorted"),
        ],
        "shop_products": [
            *(
                (str(product_id), str(product_id % 4 + 1))
                for product_id in range(1, 12)
            ),
            ("007", "01"),
            (" +2\t", "4"),
            ("12", None),
            ("13", "9"),
            ("SKU-1", "1"),
            ("1.0", "1"),
            ("99999999999999999999", "1"),
            ("099999999999999999999", "1"),
            ("-0", "1"),
            ("0", "1"),
            (None, "1"),
        ],
        "shop_customers": [
            {
                "customer_id": rng.choice([1001, *range(-2, 50)]),
                "email": rng.choice(emails + [None] * 20),
                "device_id": rng.choice(
                    ["", "a@shop.example", None, *map(str, range(80))]
                ),
                "home_region": rng.choice(["North", "north", "Øst", None]),
            }
            for _ in range(60)
        ],
        "shop_transactions": transactions + transactions[:15],
        "click_stream": [
            {
                **_random_click(rng),
                "row_no": row_no,
                "ts": at(_random_epoch_seconds(rng)) if rng.random() > 0.05 else None,
            }
            for row_no in rng.sample(range(-(2**40), 2**40), 1100)
        ],
        "topic_messages": [
            *(_random_message(rng, index) for index in range(700)),
            make_message(
                0,
                "alone in a partition that starts late",
                9,
                _DST_START_EPOCH_S + 30 * _DAY_S,
            ),
        ],
        "score_models": [
            ("defaults", None, None),
            ("below zero", -1.0, []),
            (
                "activity",
                1.0,
                ["ts", None, "session_id", "customer_id", "product_id", "unused"],
            ),
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
