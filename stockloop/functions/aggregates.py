"""Order-independent aggregates that support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for unmatched rows after an outer join."""
    return F.coalesce(value, F.lit(0))


def exact_square(value: Column) -> Column:
    """Square an integer using decimal arithmetic to avoid overflow."""
    return value.cast(_INTEGER_DECIMAL_TYPE) * value.cast(_INTEGER_DECIMAL_TYPE)


def scatter(count: Column, value_sum: Column, sum_of_squares: Column) -> Column:
    """Compute the exact population variance multiplied by ``count`` squared.

    Zeros do not affect either sum, so a sparse series does not need to be zero-filled.
    """
    return sum_of_squares * count - exact_square(value_sum)
