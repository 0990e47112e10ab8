"""Daily demand per product, and metrics based on its volume and variability.

Each series covers every day with a transaction in any store, with 0 where the product did not sell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import exact_square, scatter, total, zero_if_null
from stockloop.operators.calendar import (
    with_business_day,
    fill_missing_days,
    log_day_count,
    log_days,
)
from stockloop.operators.ordered import with_running_totals
from stockloop.operators.transactions import get_demand_lines, get_stock_movement_lines
from stockloop.session import checkpoint

# Cumulative percentages of revenue at which classes A and B end.
ABC_LIMITS = (80, 95)


def daily_units(txns: DataFrame, keys: Sequence[str] = ("upc",)) -> DataFrame:
    """Sum net ``units`` per group and ``business_day``, omitting days without line items."""
    lines = get_stock_movement_lines(with_business_day(txns))
    return lines.groupBy(*keys, "business_day").agg(F.sum("quantity").alias("units"))


def series_sums(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sum and the sum of squares of each group's daily ``units``."""
    return daily.groupBy(*keys).agg(
        F.sum("units").alias("units"),
        F.sum(exact_square(F.col("units"))).alias("squares"),
    )


def rolling_velocity(txns: DataFrame) -> DataFrame:
    """Compute rolling 7-day sales velocity and week-over-week growth per product and day."""
    window = Window.partitionBy("upc").orderBy(F.unix_date("business_day"))
    this_week = F.col("units_7d")
    last_week = F.col("previous_7d")
    return (
        fill_missing_days(daily_units(txns), ["upc"], "units", log_days(txns))
        .withColumns(
            {
                "units_7d": F.sum("units").over(window.rangeBetween(-6, 0)),
                "previous_7d": zero_if_null(
                    F.sum("units").over(window.rangeBetween(-13, -7))
                ),
            }
        )
        .withColumns(
            {
                "velocity": this_week / 7,
                "growth": F.when(last_week > 0, (this_week - last_week) / last_week),
            }
        )
    )


def abc_xyz_classes(txns: DataFrame) -> DataFrame:
    """Classify products as A to C by revenue share and X to Z by daily demand variability.

    The coefficient of variation is below 0.5 for X and below 1 for Y. Thresholds are compared in
    exact arithmetic, so rounding errors cannot misclassify a product on a boundary.
    """
    daily = (
        get_stock_movement_lines(with_business_day(txns), "price")
        .groupBy("upc", "business_day")
        .agg(
            F.sum("quantity").alias("units"),
            total(F.col("price") * F.col("quantity")).alias("revenue"),
        )
    )
    totals = checkpoint(
        daily.groupBy("upc")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum(exact_square(F.col("units"))).alias("squares"),
        )
        .filter(F.col("revenue") > 0)
        .withColumn(
            "scatter", scatter(log_day_count(txns), F.col("units"), F.col("squares"))
        )
    )
    ranked = with_running_totals(
        totals, [F.desc("revenue"), "upc"], through=F.col("revenue")
    )
    ranked = ranked.withColumn("chain", totals.agg(F.sum("revenue")).scalar())

    preceding_revenue = F.col("through") - F.col("revenue")
    total_revenue = F.col("chain")
    units = F.col("units")
    scaled_variance = F.col("scatter")
    in_a, in_b = (
        preceding_revenue * 100 < total_revenue * limit for limit in ABC_LIMITS
    )
    xyz = (
        F.when((units <= 0) | (scaled_variance >= exact_square(units)), "Z")
        .when(scaled_variance * 4 >= exact_square(units), "Y")
        .otherwise("X")
    )
    return ranked.select(
        "upc",
        "revenue",
        (preceding_revenue.cast("double") / total_revenue.cast("double")).alias(
            "share_before"
        ),
        F.when(in_a, "A").when(in_b, "B").otherwise("C").alias("abc"),
        F.when(units > 0, F.sqrt(scaled_variance) / units).alias("variation"),
        xyz.alias("xyz"),
    )


def bullwhip_ratio(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the ratio of daily store order variance to daily sales variance per product sold."""
    daily_orders = (
        with_business_day(requests)
        .groupBy("upc", "business_day")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.array_contains(log_days(txns), F.col("business_day")))
    )

    def compute_variance(daily: DataFrame, name: str) -> DataFrame:
        sums = series_sums(daily, ["upc"]).withColumn("days", log_day_count(txns))
        scaled_variance = scatter(F.col("days"), F.col("units"), F.col("squares")).cast(
            "double"
        )
        return sums.select(
            "upc", (scaled_variance / (F.col("days") * F.col("days"))).alias(name)
        )

    return (
        compute_variance(daily_units(txns), "sales_variance")
        .join(compute_variance(daily_orders, "order_variance"), "upc", "left")
        .fillna(0.0, "order_variance")
        .withColumn("ratio", F.try_divide("order_variance", "sales_variance"))
    )


def price_elasticity(txns: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a log-log linear regression of daily units on maximum daily price for each product."""
    daily = (
        get_demand_lines(with_business_day(txns), "price")
        .filter(F.col("price") > 0)
        .groupBy("upc", "business_day")
        .agg(F.ln(F.max("price")).alias("x"), F.ln(F.sum("quantity")).alias("y"))
    )
    fits = daily.groupBy("upc").agg(
        F.count("*").alias("observations"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
    )
    return fits.filter(F.col("varies") & (F.col("observations") >= min_days)).drop(
        "varies"
    )
