"""Skew-tolerant ranking and running totals.

A standard window sorts an entire group in a single task. This module range-partitions rows by the
sort order and processes each partition independently. When a group spans several partitions, its
totals from the preceding partitions are added as an offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.session import checkpoint

SortOrder = Sequence[Column | str]
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def top_k(
    df: DataFrame, k: int, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    if not by:
        return df.orderBy(*order_by).limit(k).withColumn("place", rank)
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row in sort order."""
    return top_k(df, 1, order_by, key_cols).drop("place")


def first_rows(
    df: DataFrame, order_by: SortOrder, limit: int | None = None
) -> DataFrame:
    """Return the first ``limit`` rows (all rows if 0 or None), with their rank in ``place``."""
    return (
        top_k(df, limit, order_by) if limit else with_row_number(df, "place", order_by)
    )


def with_row_number(
    df: DataFrame, name: str, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as column ``name``. Keys must not be null."""
    return with_running_totals(df, order_by, by, **{name: F.lit(1)})


def with_running_totals(
    df: DataFrame, order_by: SortOrder, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of ``measures``.

    Keys and measures must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable for downstream steps.
    partitioned = checkpoint(
        df.withColumns(measures)
        .repartitionByRange(*by, *order_by)
        .withColumns({"_range": F.spark_partition_id(), "_table": F.lit(True)})
    )
    group_cols = list(by) or ["_table"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    offset = F.struct(
        *(F.sum(name).over(offset_window).alias(name) for name in measures)
    )
    has_preceding = F.count("*").over(offset_window) > 0
    offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_range",
            *group_cols,
            offset.alias("_carry"),
            has_preceding.alias("_continues"),
        )
        .filter("_continues")
    )
    local_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order_by)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    # Hash partitioning would assign several ranges to one task. The +1 handles empty input.
    num_partitions = partitioned.rdd.getNumPartitions() + 1
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns({name: F.sum(name).over(local_window) for name in measures})
        # Safe to broadcast: at most one row per partition, as only its first group needs an offset.
        .join(F.broadcast(offsets), ["_range", *group_cols], "left")
        .withColumns(
            {
                name: F.col(name) + zero_if_null(F.col("_carry")[name])
                for name in measures
            }
        )
        .drop("_range", "_table", "_carry", "_continues")
    )
