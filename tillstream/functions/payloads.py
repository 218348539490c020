"""Column functions for message payloads: JSON objects with arbitrary keys, stored as ``map<string, string>``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import let
from tillstream.functions.text import STRICT_JSON_OPTIONS, as_number

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, in UTC.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_DECIMAL_SECONDS_PATTERN = r"\A *+([+-]?\d++)(?:\.\d++)?+ *+\z"
# The JSON parser reformats an unquoted 1729296993.5 as 1.7292969935E9.
_SCIENTIFIC_SECONDS_PATTERN = r"\A-?\d\.\d++E-?\d++\z"


def encode_payload(fields: Iterable[Column]) -> Column:
    """Serialize the named columns as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_payload(text: Column) -> Column:
    """Parse a JSON object into a map, returning null for any other input.

    Numbers, booleans and nested values become compact JSON strings. Duplicate keys keep their last value.
    """
    return let(
        F.from_json(text, "map<string, string>", STRICT_JSON_OPTIONS),
        _last_value_per_key,
    )


def _last_value_per_key(payload: Column) -> Column:
    """Deduplicate map keys in O(n log n) by sorting on key and position and keeping the last entry per key."""

    def deduplicate(entries: Column) -> Column:
        last_entries = F.filter(
            entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(entries, index + 1)["key"]
            ),
        )
        by_position = F.transform(
            last_entries,
            lambda entry: F.struct(
                *(entry[name].alias(name) for name in ("place", "entry"))
            ),
        )
        return F.map_from_entries(F.sort_array(by_position)["entry"])

    def with_position(entry: Column, position: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), position.alias("place"), entry.alias("entry")
        )

    sorted_entries = F.sort_array(F.transform(F.map_entries(payload), with_position))
    has_duplicate_keys = F.size(F.array_distinct(F.map_keys(payload))) < F.size(payload)
    return F.when(has_duplicate_keys, let(sorted_entries, deduplicate)).otherwise(
        payload
    )


def payload_field(key: str) -> Column:
    """Return the value for ``key`` in a decoded message's ``json`` column, or null if the key is absent."""
    return F.col("json")[key]


def payload_may_contain(word: str) -> Column:
    """Check whether a raw payload may contain an alphabetic word, without decoding or parsing it.

    JSON can encode any letter as a Unicode escape, so payloads containing one always pass this check.
    """
    body = F.col("value").cast("string")
    return body.contains(word) | body.contains("\\u")


def epoch_time(text: Column) -> Column:
    """Parse epoch seconds into a timestamp, truncating fractional seconds.

    Returns null for invalid input and for timestamps outside the years 1 to 9999, which also rejects
    values from clocks that report milliseconds.
    """
    decimal_seconds = F.nullif(
        F.regexp_extract(text, _DECIMAL_SECONDS_PATTERN, 1), F.lit("")
    ).try_cast("long")
    scientific_seconds = F.when(
        text.rlike(_SCIENTIFIC_SECONDS_PATTERN),
        text.try_cast("double").try_cast("long"),
    )
    return let(F.coalesce(decimal_seconds, scientific_seconds), _safe_timestamp_seconds)


def _safe_timestamp_seconds(seconds: Column) -> Column:
    return F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def drop_map_keys(payload: Column, keys: Iterable[str]) -> Column:
    """Remove the given keys from the map."""
    keys = list(keys)
    return F.map_filter(payload, lambda key, _: ~key.isin(keys)) if keys else payload


def extract_numeric_entries(payload: Column) -> Column:
    """Return the entries with numeric values as a ``map<string, double>``."""
    numeric_map = F.transform_values(payload, lambda _, text: as_number(text))
    return F.map_filter(numeric_map, lambda _, value: value.isNotNull())


def sum_map_values(numeric_map: Column) -> Column:
    """Sum a map of doubles, returning 0 for an empty map and null for a null map."""
    return F.aggregate(F.map_values(numeric_map), F.lit(0.0), lambda acc, x: acc + x)


def numeric_sum(payload: Column, exclude_keys: Iterable[str] = ()) -> Column:
    """Sum the payload's numeric values, returning null for a null payload."""
    zero = F.lit(0.0)
    values = F.map_values(drop_map_keys(payload, exclude_keys))
    return F.aggregate(
        values, zero, lambda acc, text: acc + F.coalesce(as_number(text), zero)
    )
