"""Estimate uncensored demand per store item from daily records of available and sold units.

On a stockout day, sales are censored: they give only a lower bound on demand. Demand is modelled as
Poisson, counted in the item's sales multiple and scaled by chain-wide weekly seasonality. The rate
is fitted by expectation-maximization (EM): the E-step imputes each stockout day with its expected
demand given the bound, and the M-step re-estimates the rate as the mean of the completed data.

Items are independent and their record counts are bounded by the number of days, so each task fits
a whole Arrow batch at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.schemas import ITEM_KEY
from stockloop.session import materialize_to_parquet

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_MULTIPLE = 4
_MIN_DAYS_TO_INFER_MULTIPLE = 5


def estimate_shelf_demand(shelf_days: DataFrame) -> DataFrame:
    """Return valid ``days``, ``sold_units``, ``sold_out_days`` and estimated demand per item.

    ``daily_demand`` is the mean demand in units per day, and ``lost_units`` is the unmet demand on
    valid days. Records are deduplicated. Those with a null or negative count, or with more units
    sold than available, are excluded. Items never in stock fall back to the chain-wide mean demand.
    """
    sold = F.col("sold_units")
    available = F.col("available_units")
    is_valid = sold.between(0, available)
    daily_record = F.struct(
        F.weekday("ts").alias("weekday"), "ts", sold, (available - sold).alias("left")
    )
    # The lowest set bit across daily sales shows whether the item sells in multiples of 2 or 4.
    uncensored_sales = F.when((sold > 0) & (sold < available), sold)
    bits = F.bit_or(uncensored_sales).bitwiseOR(_MAX_MULTIPLE)
    multiple = F.when(
        F.count(uncensored_sales) >= _MIN_DAYS_TO_INFER_MULTIPLE, bits.bitwiseAND(-bits)
    )
    items = materialize_to_parquet(
        shelf_days.groupBy(*ITEM_KEY).agg(
            F.collect_set(F.when(is_valid, daily_record)).alias("records"),
            multiple.otherwise(1).alias("multiple"),
        )
    )
    always_stocked = items.filter(F.array_min("records.left") > 0).select(
        F.inline("records")
    )
    weekday_means = dict(
        always_stocked.groupBy("weekday").agg(F.avg("sold_units")).collect()
    )
    prior_mean = np.mean([*weekday_means.values()] or [0]) or 1.0
    seasonality = np.array(
        [
            (weekday_means.get(weekday) or prior_mean) / prior_mean
            for weekday in range(7)
        ]
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _fit_censored_demand(batch, seasonality, prior_mean) for batch in batches
        )

    output_schema = """
        retail_id string, upc string, days int, sold_units bigint, sold_out_days bigint,
        daily_demand double, lost_units double
    """
    return items.mapInArrow(fit_batches, output_schema).withColumn(
        "demand_units", sold + F.col("lost_units")
    )


def _fit_censored_demand(
    items: pa.RecordBatch, seasonality: np.ndarray, prior_mean: float
) -> pa.RecordBatch:
    records = items["records"].flatten()
    item_idx = items["records"].value_parent_indices().to_numpy()
    weekday, sold, remaining = (
        records.field(name).to_numpy() for name in ("weekday", "sold_units", "left")
    )
    multiple = items["multiple"].to_numpy()
    purchases = np.ceil(sold / multiple[item_idx])
    sold_out = remaining < multiple[item_idx]

    def sum_by_item(values: np.ndarray) -> np.ndarray:
        return np.bincount(item_idx, values, len(items)).astype(float)

    # Zero-stock days are uninformative. One pseudo-purchase at the prior rate keeps the rate finite.
    is_informative = (sold > 0) | ~sold_out
    exposure = multiple / prior_mean + sum_by_item(
        seasonality[weekday] * is_informative
    )
    rate = np.zeros(len(items))
    demand = purchases.copy()
    while not np.allclose(
        rate, rate := (1 + sum_by_item(demand * is_informative)) / exposure, rtol=1e-4
    ):
        expected = rate[item_idx[sold_out]] * seasonality[weekday[sold_out]]
        demand[sold_out] = _truncated_poisson_mean(purchases[sold_out], expected)
    return pa.record_batch(
        {
            **{name: items[name] for name in ITEM_KEY},
            "days": items["records"].value_lengths(),
            "sold_units": sum_by_item(sold).astype(np.int64),
            "sold_out_days": sum_by_item(sold_out).astype(np.int64),
            "daily_demand": rate * multiple,
            "lost_units": sum_by_item((demand * multiple[item_idx] - sold) * sold_out),
        }
    )


def _truncated_poisson_mean(lower_bound: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Return ``E[X | X >= lower_bound]`` for ``X ~ Poisson(mean)``."""
    # Sum the series for P(X >= lower_bound) / P(X = lower_bound).
    tail_ratio = np.ones(len(mean))
    term = np.ones(len(mean))
    step = 0
    while term.any():
        step += 1
        term *= (
            mean
            / (lower_bound + step)
            * ((term > 1e-9 * tail_ratio) & (tail_ratio < 1e12))
        )
        tail_ratio += term
    return np.maximum(mean + lower_bound / tail_ratio, lower_bound)
