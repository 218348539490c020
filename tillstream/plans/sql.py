"""Shared common table expressions (DuckDB dialect) for the SQL that accompanies each query."""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a UTC timestamp without time zone."""
    return f"timezone('UTC', {timestamp_expr})"


def to_shop_time(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to the shop's local time zone."""
    return f"timezone('Australia/Melbourne', {timestamp_expr})"


def try_parse_integer(expr: str, type_name: str = "INTEGER") -> str:
    """Return SQL that parses optionally signed ASCII digits as an integer, or null if invalid."""
    return rf"TRY_CAST(regexp_extract({expr}, '^\s*([+-]?\d+)\s*$', 1) AS {type_name})"


def _try_parse_json(expr: str) -> str:
    """Return SQL that parses JSON, allowing single-quoted strings. Malformed input yields null."""
    return rf"""TRY_CAST(regexp_replace({expr}, '"((?:[^"\\]|\\.)*)"|''([^''"\\]*)''', '"\1\2"', 'g') AS JSON)"""


def _extract_item_field(name: str, type_name: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if type_name == "DOUBLE" else "")
    return f"CASE WHEN json_type(e, '{name}') IN ({json_types}) THEN TRY_CAST(e ->> '{name}' AS {type_name}) END"


def sales(
    transactions: str = "shop_transactions",
    products: str = "shop_products",
    categories: str = "shop_categories",
) -> str:
    """Build the sales CTEs: parsed ``orders``, line ``items``, ``listings`` and ``joined`` (items with listings)."""
    return f"""
    parsed AS (
        SELECT * EXCLUDE (document), list_transform(
            CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]') WHEN 'OBJECT' THEN [document] END,
            lambda e: struct_pack(
                product_id := {_extract_item_field("product_id", "INTEGER")},
                quantity := {_extract_item_field("quantity", "INTEGER")},
                price := {_extract_item_field("item_price", "DOUBLE")}
            )) AS basket
        FROM (SELECT *, {_try_parse_json("product_metadata")} AS document FROM {transactions})
    ),
    orders AS (
        SELECT *, list_sum(list_transform(basket, lambda item: item.price * item.quantity)) AS basket_value FROM parsed
    ),
    items AS (
        SELECT *, price * quantity AS revenue
        FROM (SELECT * EXCLUDE (basket), unnest(basket, recursive := true) FROM parsed)
    ),
    listings AS (
        SELECT {try_parse_integer("id")} AS product_id, category_id, cat_level1, cat_level2
        FROM {products} LEFT JOIN {categories} USING (category_id)
    ),
    joined AS (SELECT * FROM items LEFT JOIN listings USING (product_id))"""


SALES_CTE = sales()

# Sorts the latest version of a transaction first.
VERSION_ORDER_BY = """exported_at DESC, total_amount DESC NULLS LAST, product_metadata DESC NULLS LAST,
    created_at DESC NULLS LAST, customer_id DESC NULLS LAST"""

_NUMBER_PATTERN = r"(?i)\s*[+-]?((\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|inf|infinity|nan)\s*"

# Converts a JSON value to a string. Spark formats unquoted decimals of ten million or more in scientific notation.
_VALUE_TEXT_EXPR = r"""
    CASE WHEN regexp_full_match(v, '-?\d{8,}\.\d+')
         THEN regexp_replace(replace(v, '.', ''), '^(-?\d)(\d+?)0*$', '\1.\2E') || (instr(ltrim(v, '-'), '.') - 2)
         ELSE json_extract_string(v, '$') END"""


def number(expr: str) -> str:
    """Return SQL that parses a string as a double using Python's float syntax, or null if invalid."""
    cleaned_expr = rf"regexp_replace({expr}, '[\s_]', '', 'g')"
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN TRY_CAST({cleaned_expr} AS DOUBLE) END"


def build_events_cte(messages: str = "topic_messages") -> str:
    """Build the ``events`` CTE: messages with payload, event time, numeric fields and both threshold predictions."""
    return rf"""
    documents AS (
        SELECT partition, "offset", {to_utc("timestamp")} AS timestamp, decode(value) AS value,
               {_try_parse_json("decode(value)")} AS document
        FROM {messages}
    ),
    payloads AS (
        SELECT partition, "offset", timestamp, value,
               CASE WHEN json_type(document) = 'OBJECT' THEN map_from_entries(list_transform(
                   list_distinct(names), lambda name: (name, texts[list_position(names, name)]))) END AS payload
        FROM (
            SELECT *, list_reverse(json_keys(document)) AS names,
                   list_reverse([{_VALUE_TEXT_EXPR} FOR v IN json_extract(document, '$.*')]) AS texts
            FROM documents
        )
    ),
    readings AS (
        SELECT *, CASE WHEN regexp_full_match(payload['ts'], ' *[+-]?\d+(\.\d+)? *|-?\d\.\d+E-?\d+')
                       THEN TRY_CAST(trunc(TRY_CAST(payload['ts'] AS DOUBLE)) AS BIGINT) END AS seconds,
               [struct_pack(name := e.key, number := TRY_CAST(regexp_replace(e.value, '[\s_]', '', 'g') AS DOUBLE))
                FOR e IN map_entries(payload) IF regexp_full_match(e.value, '{_NUMBER_PATTERN}')] AS numbers
        FROM payloads
    ),
    sums AS (
        SELECT *,
               CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
                    THEN make_timestamp(seconds * 1000000) END AS event_time,
               CASE WHEN payload IS NOT NULL THEN coalesce(list_sum([n.number FOR n IN numbers]), 0) END AS numeric_sum,
               CASE WHEN payload IS NOT NULL THEN coalesce(list_sum([
                   n.number FOR n IN numbers IF n.name NOT IN ('ts', 'session_id', 'customer_id', 'product_id')
               ]), 0) END AS feature_sum
        FROM readings
    ),
    events AS (
        SELECT *, date_diff('second', event_time, date_trunc('second', timestamp)) AS delay_s,
               CAST({to_shop_time(to_utc("event_time"))} AS DATE) AS event_date,
               CASE WHEN numeric_sum > 1 AND NOT isnan(numeric_sum) THEN 1 ELSE 0 END AS default_prediction,
               CASE WHEN feature_sum > 1 AND NOT isnan(feature_sum) THEN 1 ELSE 0 END AS prediction
        FROM sums
    )"""


EVENTS_CTE = build_events_cte()
