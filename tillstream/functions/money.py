"""Helpers for comparing monetary amounts aggregated as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    """Round to two decimal places so floating-point summation order does not affect rankings."""
    return F.round(amount, 2)


def share_of(amount: Column, total: Column) -> Column:
    """Return ``amount / total``, or null if the total rounds to zero cents, as when refunds offset sales."""
    return F.when(to_cents(total) != 0, F.try_divide(amount, total))
