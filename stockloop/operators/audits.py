"""Referential integrity checks of sales, orders and stock against the master tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_unknown_ids(df: DataFrame, master: DataFrame, key: str) -> DataFrame:
    """Count the occurrences of each non-null ``key`` in ``df`` that is missing from ``master``."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.join(master, key, "left_anti").withColumnRenamed(key, "missing_id")


def audit_unknown_ids(
    checks: Mapping[str, tuple[DataFrame, DataFrame, str]],
) -> DataFrame:
    """Run ``find_unknown_ids`` for each named check and union the results into one report."""
    reports = (
        find_unknown_ids(*check).select(F.lit(name).alias("check_name"), "*")
        for name, check in checks.items()
    )
    return reduce(DataFrame.unionByName, reports)
