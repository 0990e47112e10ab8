"""Jointly optimize reorder points and order quantities for the stores and the warehouse.

Lower warehouse inventory delays store orders, so stores need more safety stock. Smaller lots reduce
inventory but cause more frequent stockouts. For each product, a grid search covers warehouse safety
factors and lot sizes. Each store item gets the lowest reorder point that meets the fill-rate
target, and the option with the lowest total on-hand inventory across both levels is selected.

Lead-time demand is modelled as logistic, which approximates the normal distribution and has an
expected shortage that can be inverted in closed form. The warehouse delay follows from Little's
law. Bulk purchases are too rare to estimate per item, so their share of chain-wide demand is
assumed lost and is deducted from each item's lost-sales allowance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.operators.calendar import log_day_count
from stockloop.operators.ordered import first_per_key
from stockloop.operators.orders import compute_order_lead_times
from stockloop.operators.stock_health import with_demand_stats
from stockloop.operators.transactions import get_demand_lines
from stockloop.schemas import ITEM_KEY
from stockloop.session import checkpoint, materialize_to_parquet

TARGET_FILL_RATE = 0.98
# Days of demand covered by a single store order and a single warehouse order.
STORE_COVER_DAYS = (2, 4, 7)
WAREHOUSE_COVER_DAYS = 7
WAREHOUSE_SAFETY_FACTORS = (-4.0, -3.0, -2.0, -1.5, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
# Standard deviation floor, in units, to avoid division by zero when demand is constant.
_MIN_STDDEV = 0.1
# A line is a bulk purchase if its quantity exceeds this multiple of the mean line quantity.
_BULK_UNITS = 5
_LOGISTIC_SCALE = math.sqrt(3) / math.pi
_POLICY_COLUMNS = ("rop", "order_quantity", "lead_days", "fill_rate", "mean_stock")


def two_level_stock_policy(
    stock: DataFrame,
    warehouse: DataFrame,
    log: DataFrame,
    messages: DataFrame,
    fill_rate: float = TARGET_FILL_RATE,
    cover_days: Sequence[int] = STORE_COVER_DAYS,
    safety_factors: Sequence[float] = WAREHOUSE_SAFETY_FACTORS,
) -> DataFrame:
    """Compute the inventory policy per item and ``site``. Warehouse rows have a null store id.

    The ``fill_rate`` and ``mean_stock`` columns are model estimates. The target applies to customer
    demand: the warehouse may have a lower fill rate if store inventory covers the delay more
    cheaply. The ``problem`` column flags items ``not_carried`` by the warehouse, which are planned
    with no warehouse delay, and items ``not_listed`` by any store, which are not reordered.
    """
    if not 0 < fill_rate < 1:
        raise ValueError("the fill rate must lie strictly between 0 and 1")
    transit_times = (
        compute_order_lead_times(messages)
        .groupBy("upc")
        .agg((F.avg("wait") / 24).alias("observed"))
    )
    # Stock is ordered and shelved once a day.
    transit_days = F.greatest(F.ceil(F.coalesce("observed", "lead_time")), F.lit(1))
    items = checkpoint(
        _estimate_demand(stock, log)
        .join(transit_times, "upc", "left")
        .withColumn("transit_days", transit_days)
        .select(
            *ITEM_KEY, "mean_units", "sd_units", "days", "bulk_share", "transit_days"
        )
    )
    lot_sizes = items.withColumn(
        "cover", F.explode(F.lit(list(cover_days)))
    ).withColumn("lot", F.ceil(F.col("mean_units") * F.col("cover")))
    options = materialize_to_parquet(
        _build_warehouse_options(lot_sizes, warehouse, safety_factors)
    )

    def build_store_policies(warehouse_options: DataFrame) -> DataFrame:
        wait_times = warehouse_options.select(
            "upc", "cover", "safety_factor", "wait_days"
        )
        return _compute_store_policies(
            lot_sizes.join(wait_times, ["upc", "cover"]), fill_rate
        )

    option_key = ["upc", "cover", "safety_factor"]
    store_stock = (
        build_store_policies(options)
        .groupBy(*option_key)
        .agg(F.sum("mean_stock").alias("in_stores"))
    )
    total_stock = F.round(F.col("in_stores") + F.col("mean_stock"), 6)
    best_options = materialize_to_parquet(
        first_per_key(
            options.join(store_stock, option_key),
            ["upc"],
            [total_stock, *option_key[1:]],
        )
    )
    not_carried = (
        lot_sizes.filter(F.col("cover") == min(cover_days))
        .join(warehouse, "upc", "left_anti")
        .withColumns({"wait_days": F.lit(0.0), "problem": F.lit("not_carried")})
    )
    not_listed = warehouse.join(best_options, "upc", "left_anti").select(
        "upc", F.lit(0.0).alias("rop"), F.lit(0).alias("order_quantity")
    )
    site_policies = [
        ("store", build_store_policies(best_options)),
        ("store", _compute_store_policies(not_carried, fill_rate)),
        ("warehouse", best_options),
        ("warehouse", not_listed.withColumn("problem", F.lit("not_listed"))),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (policies.withColumn("site", F.lit(site)) for site, policies in site_policies),
    ).select("site", *ITEM_KEY, *_POLICY_COLUMNS, "transit_days", "problem")


def _estimate_demand(stock: DataFrame, log: DataFrame) -> DataFrame:
    """Add smoothed demand statistics, the number of log ``days`` and the chain's ``bulk_share``.

    Low sales may be due to sampling noise, so each item is smoothed with one extra sale of the
    chain-wide mean quantity.
    """
    lines = get_demand_lines(log)
    quantity = F.col("quantity")
    mean_quantity, second_moment = (
        mean or 1 for mean in lines.agg(F.avg(quantity), F.avg(quantity**2)).first()
    )
    bulk_quantity = F.when(quantity > _BULK_UNITS * mean_quantity, quantity).otherwise(
        0
    )
    bulk_share = (lines.agg(F.avg(bulk_quantity)).first()[0] or 0) / mean_quantity
    days = F.col("days")
    return (
        with_demand_stats(stock, log)
        .withColumn("bulk_share", F.lit(bulk_share))
        .withColumn("days", F.greatest(log_day_count(log), F.lit(1)))
        .withColumns(
            {
                "mean_units": F.col("mean_units") + mean_quantity / days,
                "sd_units": F.sqrt(F.pow("sd_units", 2) + second_moment / days),
            }
        )
    )


def _build_warehouse_options(
    lot_sizes: DataFrame, warehouse: DataFrame, safety_factors: Sequence[float]
) -> DataFrame:
    """Compute warehouse policy and ``wait_days`` per product, store lot size and safety factor."""
    demand = lot_sizes.groupBy("upc", "cover").agg(
        F.sum("mean_units").alias("mean_units"),
        F.sum(F.pow("sd_units", 2)).alias("daily_variance"),
        # Batch ordering by a store adds lot**2 / 6 to the upstream demand variance.
        F.sum(F.pow("lot", 2) / 6).alias("lot_variance"),
        (F.sum(F.col("lot") * F.col("mean_units")) / F.sum("mean_units")).alias(
            "store_lot"
        ),
    )
    mean = F.col("mean_units")
    lead_days = F.col("lead_days")
    stddev = F.col("spread")
    # Store orders are never partially shipped, so stock below a full lot is effectively unavailable.
    remnant_stock = (F.col("store_lot") - 1) / 2
    order_quantity = F.col("order_quantity")
    safety_stock = F.col("rop") - mean * lead_days - remnant_stock
    shortage = _expected_shortage(safety_stock, stddev)
    # During a stockout, half of the cycle's shortage is backordered on average.
    backorders = shortage * (shortage + stddev) / 2 / order_quantity
    return (
        demand.join(warehouse.select("upc", "lead_time"), "upc")
        .withColumn("safety_factor", F.explode(F.lit(list(safety_factors))))
        .withColumn(
            "lead_days", F.greatest(F.col("lead_time").cast("double"), F.lit(0.0))
        )
        .withColumn(
            "spread",
            _clamped_stddev(
                F.col("daily_variance") * lead_days + F.col("lot_variance")
            ),
        )
        .withColumns(
            {
                "rop": _round_up_units(
                    mean * lead_days + remnant_stock + F.col("safety_factor") * stddev
                ),
                "order_quantity": F.ceil(
                    mean * F.greatest(lead_days, F.lit(WAREHOUSE_COVER_DAYS))
                ),
            }
        )
        .withColumns(
            {
                "fill_rate": 1
                - (shortage - _expected_shortage(safety_stock + order_quantity, stddev))
                / order_quantity,
                "mean_stock": order_quantity / 2
                + safety_stock
                + remnant_stock
                + backorders,
                "wait_days": backorders / mean,
            }
        )
    )


def _compute_store_policies(lot_sizes: DataFrame, fill_rate: float) -> DataFrame:
    """Compute the lowest store reorder point that meets ``fill_rate`` under a lost-sales model."""
    mean = F.col("mean_units")
    lead_days = F.col("lead_days")
    stddev = F.col("spread")
    undershoot, undershoot_variance = _undershoot_moments(mean, F.col("sd_units"))
    expected_demand = mean * lead_days + undershoot
    # Assume that the standard deviation of the warehouse delay equals its mean.
    wait_variance = F.pow(mean * F.col("wait_days"), 2)
    # Include the estimation error of the mean, which persists over the whole lead time.
    demand_variance = F.pow("sd_units", 2) * lead_days * (1 + lead_days / F.col("days"))
    variance = demand_variance + wait_variance + undershoot_variance
    max_loss_rate = F.greatest(
        1 - fill_rate - F.col("bulk_share"), F.lit((1 - fill_rate) / 4)
    )
    allowed_shortage = F.col("lot") * max_loss_rate / (1 - max_loss_rate)
    order_quantity = F.col("order_quantity")
    safety_stock = F.col("rop") - expected_demand
    shortage = _expected_shortage(safety_stock, stddev)
    return (
        lot_sizes.withColumn("lead_days", F.col("transit_days") + F.col("wait_days"))
        .withColumn("spread", _clamped_stddev(variance))
        .withColumn(
            "rop",
            _round_up_units(
                expected_demand + _safety_stock_for_shortage(allowed_shortage, stddev)
            ),
        )
        # An item has at most one open order, so a delivery must restore stock to the reorder point.
        .withColumn("order_quantity", F.greatest("lot", F.col("rop").cast("bigint")))
        .withColumns(
            {
                "fill_rate": order_quantity / (order_quantity + shortage),
                "mean_stock": order_quantity / 2 + safety_stock + shortage,
            }
        )
    )


def _undershoot_moments(mean: Column, stddev: Column) -> tuple[Column, Column]:
    """Return the mean and variance of reorder point undershoot, assuming gamma daily demand."""
    dispersion = F.pow(stddev, 2) / mean
    return (mean + dispersion) / 2, (mean + dispersion) * (mean + 5 * dispersion) / 12


def _clamped_stddev(variance: Column) -> Column:
    return F.greatest(F.sqrt(variance), F.lit(_MIN_STDDEV))


def _round_up_units(units: Column) -> Column:
    return F.greatest(F.ceil(units), F.lit(1)).cast("double")


def _expected_shortage(safety_stock: Column, stddev: Column) -> Column:
    """Return the expected lead-time demand in excess of its mean plus ``safety_stock``."""
    scale = stddev * _LOGISTIC_SCALE
    return F.greatest(-safety_stock, F.lit(0.0)) + scale * F.log1p(
        F.exp(-F.abs(safety_stock) / scale)
    )


def _safety_stock_for_shortage(shortage: Column, stddev: Column) -> Column:
    """Return the safety stock for a given ``shortage``; the inverse of ``_expected_shortage``."""
    scale = stddev * _LOGISTIC_SCALE
    return -shortage - scale * F.ln(-F.expm1(-shortage / scale))
