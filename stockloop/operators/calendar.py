"""Business day helpers. The number of distinct days is bounded by date range, not data volume."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import day_of


def with_business_day(txns: DataFrame) -> DataFrame:
    """Drop transactions with a null timestamp and add ``business_day``."""
    return txns.filter(F.col("ts").isNotNull()).withColumn("business_day", day_of("ts"))


def log_days(txns: DataFrame) -> Column:
    """Return the sorted array of distinct transaction days as a scalar subquery."""
    return _distinct_days(txns, "ts").agg(F.sort_array(F.collect_list("day"))).scalar()


def log_day_count(txns: DataFrame) -> Column:
    """Return the number of distinct transaction days as a scalar subquery."""
    return _distinct_days(txns, "ts").agg(F.count("*")).scalar()


def list_days(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct days of a date or timestamp column into a sorted list."""
    return sorted(row.day for row in _distinct_days(df, date_col).collect())


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], value_col: str, days: Column
) -> DataFrame:
    """Zero-fill each group's daily series by adding a row for every missing day in ``days``."""
    series = daily.groupBy(*keys).agg(
        F.collect_list(F.struct("business_day", value_col)).alias("seen")
    )
    series = series.withColumn("missing", F.array_except(days, "seen.business_day"))
    zero_rows = F.transform(
        "missing",
        lambda day: F.struct(
            day.alias("business_day"), F.lit(0).cast("bigint").alias(value_col)
        ),
    )
    return series.select(*keys, F.inline(F.concat("seen", zero_rows)))


def _distinct_days(df: DataFrame, date_col: str) -> DataFrame:
    return (
        df.filter(F.col(date_col).isNotNull())
        .select(day_of(date_col).alias("day"))
        .distinct()
    )
