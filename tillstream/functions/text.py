"""Column functions for parsing numbers, keys and search terms from manually entered or exported text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark parses unquoted NaN and Infinity as numbers by default, but they are not valid JSON.
STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

_INTEGER = r"\A\s*+[+-]?\d++\s*+\z"

# The formats accepted by Python's float(). Possessive quantifiers keep matching linear in the input length.
_DIGITS = r"\d++(?:_\d++)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?+)?+|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?+"
_SPACE = r"\p{IsWhite_Space}"
_NUMBER = rf"\A{_SPACE}*+[+-]?(?:{_DECIMAL}|(?i:infinity|inf|nan)){_SPACE}*+\z"
_UNSUPPORTED_CAST_CHARS = rf"[_{_SPACE}]|[+-](?=[nN])"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def as_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer (``' 007'`` becomes 7), or return null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def as_plain_decimal(text: Column) -> Column:
    """Strip whitespace, plus sign and leading zeros from an integer of any length, or return null if invalid."""
    digits = F.regexp_extract(text, r"0*(\d+)", 1)
    sign = F.when(text.contains("-") & (digits != "0"), "-").otherwise("")
    return F.when(text.rlike(_INTEGER), F.concat(sign, digits))


def as_number(text: Column) -> Column:
    """Parse a string as a double using Python's ``float()`` syntax, or return null if invalid.

    A plain cast behaves differently: it accepts ``2d`` and ``0x1p3`` but rejects ``1_000`` and ``-nan``.
    Non-ASCII digits are not supported.
    """
    cleaned = F.regexp_replace(text, _UNSUPPORTED_CAST_CHARS, "")
    return F.when(
        text.rlike(_NUMBER),
        F.coalesce(text.try_cast("double"), cleaned.try_cast("double")),
    )


def search_term(text: Column) -> Column:
    """Lowercase a search term and normalize its whitespace, returning null if the result is empty."""
    return non_empty(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))
