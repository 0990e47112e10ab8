"""Per-basket metrics, computed on the line item array without exploding it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_DECIMAL_TYPE = "decimal(37,2)"


def basket_total(line_items: Column | str) -> Column:
    """Sum price times quantity exactly: 0 for an empty basket, null if an item lacks either."""
    return F.aggregate(
        line_items,
        F.lit(0).cast(_SUM_DECIMAL_TYPE),
        lambda acc, item: (acc + item["price"] * item["quantity"]).cast(
            _SUM_DECIMAL_TYPE
        ),
    )


def sum_non_null(counts: Column | str) -> Column:
    """Sum the non-null integers in an array, returning 0 if there are none."""
    return F.aggregate(
        F.array_compact(counts), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
