"""Predict restock delivery time from the planned time plus weekday, store and product corrections.

Shipments are dispatched daily, so the planned time runs to the start of the day on which the lead
time ends. Each correction is the median residual after the previous corrections, which makes it
robust to lost and very late orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import zero_if_null
from stockloop.functions.times import minute_of_day
from stockloop.session import checkpoint, materialize_to_parquet

# Maps each factor to the minimum number of orders required to fit a correction for a level.
FACTORS = {"chain": 1, "weekday": 5, "retail_id": 5, "upc": 20}
DEFAULT_LEAD_TIME = 1


def fit(orders: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Fit additive ``hours`` per ``factor`` and ``level`` from orders with a known ``wait``."""
    predictions = checkpoint(
        _with_baseline_prediction(orders, warehouse).select(
            *FACTORS, "wait", "predicted_hours"
        )
    )
    # Rounding lowers cardinality, keeping the median's partial aggregates small and cheap to merge.
    median_residual = F.median(F.round(F.col("wait") - F.col("predicted_hours"), 1))
    corrections = []
    for factor, min_orders in FACTORS.items():
        by_level = predictions.groupBy(
            F.lit(factor).alias("factor"), F.col(factor).alias("level")
        )
        level_stats = by_level.agg(
            median_residual.alias("hours"), F.count(factor).alias("orders")
        )
        corrections.append(
            materialize_to_parquet(level_stats.filter(F.col("orders") >= min_orders))
        )
        predictions = _apply_factor_correction(predictions, corrections[-1], factor)
    return reduce(DataFrame.unionByName, corrections)


def predict(model: DataFrame, orders: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to orders with a store, a product and a ``requested_at``."""
    predictions = _with_baseline_prediction(orders, warehouse)
    for factor in FACTORS:
        predictions = _apply_factor_correction(predictions, model, factor)
    clamped_hours = F.greatest("predicted_hours", F.lit(0.0))
    return predictions.select(*orders.columns, clamped_hours.alias("predicted_hours"))


def _with_baseline_prediction(orders: DataFrame, warehouse: DataFrame) -> DataFrame:
    lead_hours = F.coalesce("lead_time", F.lit(DEFAULT_LEAD_TIME)) * 24.0
    return orders.join(warehouse.select("upc", "lead_time"), "upc", "left").withColumns(
        {
            "chain": F.lit("all"),
            "weekday": F.weekday("requested_at").cast("string"),
            "predicted_hours": lead_hours - minute_of_day("requested_at") / 60,
        }
    )


def _apply_factor_correction(
    predictions: DataFrame, model: DataFrame, factor: str
) -> DataFrame:
    corrections = model.filter(F.col("factor") == factor)
    if factor == "chain":
        joined = predictions.withColumn("hours", corrections.select("hours").scalar())
    else:
        joined = predictions.join(
            corrections.select(F.col("level").alias(factor), "hours"), factor, "left"
        )
    corrected_hours = F.col("predicted_hours") + zero_if_null("hours")
    return joined.withColumn("predicted_hours", corrected_hours).drop("hours")
