"""Store traffic: intraday turnout profiles, daily anomaly detection and visit sessionization."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.functions.times import minute_of_day
from stockloop.operators.calendar import with_business_day, fill_missing_days, log_days

VISIT_GAP = timedelta(minutes=30)
VISITOR_KEY = ("retail_id", "client_id")


@dataclass(frozen=True)
class OpeningHours:
    """Trading hours split into time slots. Turnout is expected to follow ``sin(hour - 2) + 2``."""

    opens: int = 8
    closes: int = 20
    slot_minutes: int = 6

    @property
    def slots(self) -> int:
        """The number of time slots per day."""
        return math.ceil((self.closes - self.opens) * 60 / self.slot_minutes)

    def angles(self) -> np.ndarray:
        """Return the turnout curve's angle in radians at the start of each slot."""
        return self.opens + np.arange(self.slots) * self.slot_minutes / 60 - 2

    def transactions(self, log: DataFrame) -> DataFrame:
        """Filter transactions to opening hours and add ``business_day`` and ``slot``."""
        slot = F.floor(
            (minute_of_day("ts") - self.opens * 60) / self.slot_minutes
        ).cast("int")
        within_hours = with_business_day(log).filter(
            F.hour("ts").between(self.opens, self.closes - 1)
        )
        return within_hours.withColumn("slot", slot)


def count_transactions_by_slot(
    log: DataFrame, hours: OpeningHours = OpeningHours()
) -> DataFrame:
    """Count each store's transactions per slot across all days, as the array ``observed``."""
    counts = hours.transactions(log).groupBy("retail_id", "slot").count()
    store_counts = counts.groupBy("retail_id").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias("counts")
    )
    observed = F.transform(
        F.sequence(F.lit(0), F.lit(hours.slots - 1)),
        lambda slot: F.coalesce(F.try_element_at("counts", slot), F.lit(0)),
    )
    return store_counts.select("retail_id", observed.alias("observed"))


def turnout_profile(
    log: DataFrame, hours: OpeningHours = OpeningHours(), scale: int = 100
) -> DataFrame:
    """Compare each store's transactions per slot with the turnout curve multiplied by ``scale``."""
    days_open = (
        hours.transactions(log)
        .groupBy("retail_id")
        .agg(F.count_distinct("business_day").alias("days_open"))
    )
    expected = F.lit(np.floor(scale * (np.sin(hours.angles()) + 2)).astype(np.int32))
    return (
        count_transactions_by_slot(log, hours)
        .join(days_open, "retail_id")
        .select(
            "retail_id", "days_open", F.posexplode("observed").alias("slot", "observed")
        )
        .withColumns(
            {
                "per_day": F.col("observed") / F.col("days_open"),
                "expected": F.get(expected, "slot"),
            }
        )
        .drop("days_open")
    )


def fit_turnout_curve(
    log: DataFrame, hours: OpeningHours = OpeningHours()
) -> DataFrame:
    """Fit turnout per store by least squares; return intercept, sine and cosine weights, and RMSE.

    All stores share one design matrix, so each fit is three dot products with its pseudo-inverse.
    """
    angles = hours.angles()
    design_matrix = np.column_stack(
        [np.ones_like(angles), np.sin(angles), np.cos(angles)]
    )
    weights = {
        name: F.aggregate(
            F.zip_with(
                "observed", F.lit(pinv_row), lambda count, weight: count * weight
            ),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        for name, pinv_row in zip(
            ("intercept", "sin_weight", "cos_weight"), np.linalg.pinv(design_matrix)
        )
    }
    fits = count_transactions_by_slot(log, hours).withColumns(weights)
    angle = F.get(F.lit(angles), "slot")
    fitted = (
        F.col("intercept")
        + F.col("sin_weight") * F.sin(angle)
        + F.col("cos_weight") * F.cos(angle)
    )
    return (
        fits.select(
            "retail_id", *weights, F.posexplode("observed").alias("slot", "observed")
        )
        .groupBy("retail_id", *weights)
        .agg(F.sqrt(F.avg(F.pow(F.col("observed") - fitted, 2))).alias("rmse"))
    )


def sales_anomalies(log: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find days on which a store's transaction count is an outlier for that weekday.

    An outlier differs from the weekday median by more than ``threshold`` times the store's median
    absolute deviation, which is clamped to a minimum of 1.
    """
    counts = (
        with_business_day(log)
        .groupBy("retail_id", "business_day")
        .agg(F.count_distinct("txn_id").alias("transactions"))
    )
    weekday_window = Window.partitionBy("retail_id", F.weekday("business_day"))
    deviation = F.col("transactions") - F.col("usual")
    return (
        fill_missing_days(counts, ["retail_id"], "transactions", log_days(log))
        .withColumn("usual", F.median("transactions").over(weekday_window))
        .withColumn(
            "spread", F.median(F.abs(deviation)).over(Window.partitionBy("retail_id"))
        )
        .filter(F.abs(deviation) > threshold * F.greatest("spread", F.lit(1.0)))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
    )


def build_partial_visits(log: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Pre-aggregate purchases per store and shopper into tumbling windows of length ``gap``.

    Purchases in the same window always belong to the same visit. However often a card is used,
    this leaves at most one row per window for ``merge_visits``.
    """
    tumbling_window = F.window("ts", f"{int(gap.total_seconds())} seconds")
    return (
        log.filter(F.col("client_id").isNotNull())
        .groupBy(*VISITOR_KEY, tumbling_window)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("transactions"),
            total("total_cost").alias("spend"),
        )
        .drop("window")
    )


def merge_visits(partial_visits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge partial or previously computed visits that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "returns", F.col("first_ts") > previous_end + F.lit(gap)
        )
        .withColumn("visit_no", F.count_if("returns").over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("transactions").alias("transactions"),
            F.sum("spend").cast(partial_visits.schema["spend"].dataType).alias("spend"),
        )
        .drop("visit_no")
    )
