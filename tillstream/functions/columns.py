"""Small helpers for building column expressions."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_not_null(*names: str) -> Column:
    """Return whether all given columns are non-null. Unlike ``dropna``, this keeps NaN and allows predicate pushdown."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream operators.

    Spark pushes a filter below a projection by copying the projected expression once per
    reference. Passing the value through a single-row generator prevents this, so an expensive
    JSON parse runs once per row. Use it as a top-level expression in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]
