"""Forecast daily demand per product from its baseline level and weekly seasonality.

The weekday profile of a slow-moving product is mostly noise, so each product's profile is shrunk
toward its category's, and each category's toward the chain's.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.baskets import sum_non_null
from stockloop.functions.times import days_literal
from stockloop.models.holdout import Period
from stockloop.operators.transactions import get_stock_movement_lines
from stockloop.session import checkpoint

# Prior strength: the units sold at which a product's or category's own profile gets 50% weight.
PRIOR_UNITS = 5000.0
_WEEKDAYS = range(7)


def fit(training: Period, products: DataFrame) -> DataFrame:
    """Fit each product's daily mean (``baseline_units``) and its ``weekday_units`` array."""
    weekday_counts = Counter(day.weekday() for day in training.days)
    num_days = max(len(training.days), 1)
    units_by_weekday = (
        total(F.when(F.weekday("business_day") == day, F.col("quantity")))
        for day in _WEEKDAYS
    )
    sales = checkpoint(
        get_stock_movement_lines(training.log)
        .groupBy("upc")
        .agg(
            F.sum("quantity").alias("units"),
            F.array(*(F.greatest(units, F.lit(0)) for units in units_by_weekday)).alias(
                "week"
            ),
        )
        .join(products.select("upc", "category"), "upc", "left")
        .fillna("", "category")
    )
    weekday_totals = F.array(*(F.sum(F.col("week")[day]) for day in _WEEKDAYS)).alias(
        "week"
    )
    uniform_prior = F.lit([weekday_counts[day] / num_days for day in _WEEKDAYS])
    chain_shares = (
        sales.agg(weekday_totals)
        .select(_smoothed_weekday_shares(uniform_prior, weight=1.0))
        .scalar()
    )
    category_shares = (
        sales.groupBy("category")
        .agg(weekday_totals)
        .withColumn("chain", chain_shares)
        .select(
            "category",
            _smoothed_weekday_shares(F.col("chain")).alias("category_shares"),
        )
    )
    units = F.greatest("units", F.lit(0))
    expected_units = (
        (
            units * F.col("shares")[day] / weekday_counts[day]
            if weekday_counts[day]
            else units / num_days
        )
        for day in _WEEKDAYS
    )
    return (
        sales.join(category_shares, "category")
        .withColumn("shares", _smoothed_weekday_shares(F.col("category_shares")))
        .select(
            "upc",
            (F.col("units") / num_days).alias("baseline_units"),
            F.array(*expected_units).alias("weekday_units"),
        )
    )


def forecast(model: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return ``baseline_units`` and ``forecast_units`` for each product on each of ``days``."""
    return model.withColumn("business_day", F.explode(days_literal(days))).select(
        "upc",
        "business_day",
        "baseline_units",
        F.get("weekday_units", F.weekday("business_day")).alias("forecast_units"),
    )


def _smoothed_weekday_shares(prior: Column, weight: float = PRIOR_UNITS) -> Column:
    """Return weekday shares of ``week``, smoothed toward ``prior`` with pseudocount ``weight``."""
    smoothed_total = sum_non_null("week") + weight
    return F.zip_with(
        "week", prior, lambda units, share: (units + weight * share) / smoothed_total
    )
