"""Estimate unconstrained demand: what each store item would have sold without stockouts.

The log has no stock levels, but a restock request shows that a sale has just taken the item below
its reorder point. Subsequent sales give a lower bound on the remaining stock. Once that bound falls
below the item's largest sale, the item is *at risk* of a stockout until the next delivery. An item
awaiting delivery is also at risk if it has no sales for far longer than its sales rate predicts.

The item's units per store basket outside these intervals are multiplied by the basket count inside
them, and any excess over actual sales counts as lost. Data is pre-aggregated per minute, so window
partition size is bounded by the number of minutes in the period.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total, zero_if_null
from stockloop.functions.times import day_of, minute_of_day
from stockloop.operators.calendar import with_business_day
from stockloop.operators.transactions import get_demand_lines
from stockloop.schemas import ITEM_KEY
from stockloop.session import checkpoint

# Treat a gap in sales as a stockout if its probability for an in-stock item is below 1 in 1,000.
_STOCKOUT_EXPECTED_SALES_THRESHOLD = math.log(1000)
_MAX_TIME_SENTINEL = 2**62


def estimate_unconstrained_demand(
    stock: DataFrame, log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return units sold, stockout count, lost sales and unconstrained demand per store item."""
    cycles = _with_basket_counts(
        checkpoint(build_delivery_cycles(stock, log, messages)), log
    )
    item_window = Window.partitionBy(*ITEM_KEY)

    def sum_by_item(col_name: str) -> Column:
        return F.sum(col_name).over(item_window)

    def rate_per_basket(amount: Column, excluded_baskets_col: str) -> Column:
        return zero_if_null(
            F.try_divide(amount, F.col("baskets") - sum_by_item(excluded_baskets_col))
        )

    is_likely_stockout = (
        F.col("silent") * rate_per_basket(sum_by_item("sales"), "silent")
        > _STOCKOUT_EXPECTED_SALES_THRESHOLD
    )
    exposed_baskets = F.greatest(
        "at_risk", F.when(is_likely_stockout & F.col("awaited"), F.col("silent"))
    )
    # Each in-stock interval ends with a sale, which would bias the rate upward for low-volume items.
    in_stock_units = (
        sum_by_item("units") - sum_by_item("units_at_risk")
    ) * F.try_divide(sum_by_item("sales") - 1, sum_by_item("sales"))
    shortfall = F.col("exposed") * rate_per_basket(in_stock_units, "exposed") - F.col(
        "units_at_risk"
    )
    lost_sales = (
        cycles.withColumn("exposed", exposed_baskets)
        .withColumn("shortfall", shortfall)
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum("units").alias("sold_units"),
            F.count_if(F.col("shortfall") > 0).alias("stockouts"),
            F.greatest(F.sum("shortfall"), F.lit(0.0)).alias("lost_units"),
        )
    )
    lost_units = F.col("lost_units")
    demand_units = F.col("sold_units") + F.col("lost_units")
    return (
        stock.join(lost_sales, ITEM_KEY, "left")
        .fillna(0, ["sold_units", "lost_units"])
        .select(
            *ITEM_KEY,
            "sold_units",
            F.when(lost_units > 0, F.col("stockouts")).otherwise(0).alias("stockouts"),
            zero_if_null(F.try_divide(lost_units, demand_units)).alias(
                "sold_out_share"
            ),
            "lost_units",
            demand_units.alias("demand_units"),
        )
    )


def build_delivery_cycles(
    stock: DataFrame, log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Sum ``units`` and count minutes with ``sales`` per item and interval between deliveries.

    A cycle ``ends`` in the minute before the next delivery. It is at risk after the minute
    ``safe_until`` and has no sales after ``sold_until``. Events within the same minute are ordered
    as delivery, then sales, then request.
    """
    sales = get_demand_lines(with_business_day(log)).select(
        *ITEM_KEY, _epoch_minute(), F.col("quantity").alias("units")
    )
    restock_events = messages.select(
        *ITEM_KEY,
        _epoch_minute(),
        (F.col("kind") == "request").alias("asked"),
        ((F.col("kind") == "delivery") & (F.col("quantity") > 0)).alias("delivered"),
    )
    minute, units = F.col("minute"), F.col("units")
    events_by_minute = (
        sales.unionByName(restock_events, allowMissingColumns=True)
        .groupBy(*ITEM_KEY, "minute")
        .agg(
            total("units").alias("units"),
            *(
                F.when(F.bool_or(name), minute).alias(name)
                for name in ("asked", "delivered")
            ),
        )
        .join(stock.select(*ITEM_KEY, "rop"), ITEM_KEY)
    )
    item_window = Window.partitionBy(*ITEM_KEY)
    cycle_window = Window.partitionBy(*ITEM_KEY, "began")
    cycle_start = F.coalesce(
        F.max("delivered").over(item_window.orderBy("minute")),
        F.lit(-_MAX_TIME_SENTINEL),
    )
    sold_since_request = F.sum(F.when(minute > F.col("asked"), units)).over(
        cycle_window.orderBy("minute")
    )
    # Assume the worst case: the sale that triggered the request was the item's largest.
    stock_lower_bound = (
        F.ceil("rop") - F.col("largest") - zero_if_null(sold_since_request)
    )
    at_risk_minute = F.when(
        (minute >= F.col("asked")) & (stock_lower_bound < F.col("largest")), minute
    )
    cycle_end = (
        F.lead("began", 1, _MAX_TIME_SENTINEL).over(item_window.orderBy("began")) - 1
    )
    return (
        events_by_minute.withColumns(
            {"began": cycle_start, "largest": F.max("units").over(item_window)}
        )
        .withColumn("asked", F.min("asked").over(cycle_window))
        .withColumn("safe_until", at_risk_minute)
        .withColumn("safe_until", F.min("safe_until").over(cycle_window))
        .groupBy(*ITEM_KEY, "began", "asked", "safe_until")
        .agg(
            F.sum("units").alias("units"),
            F.count_if(units > 0).alias("sales"),
            total(F.when(minute > F.col("safe_until"), units)).alias("units_at_risk"),
            F.max(F.when(units > 0, minute)).alias("sold_until"),
        )
        .withColumn("ends", cycle_end)
        .withColumns(
            {
                "safe_until": F.coalesce("safe_until", "ends"),
                "sold_until": F.coalesce("sold_until", F.col("began") - 1),
                "awaited": F.col("asked").isNotNull()
                | (F.col("ends") < _MAX_TIME_SENTINEL - 1),
            }
        )
    )


def _with_basket_counts(cycles: DataFrame, log: DataFrame) -> DataFrame:
    """Add total store ``baskets`` and counts while ``at_risk`` or after the last sale (``silent``)."""
    boundary_cols = ("safe_until", "sold_until", "ends")
    boundaries = cycles.select("*", F.explode(F.array(*boundary_cols)).alias("minute"))
    store_window = Window.partitionBy("retail_id")
    cumulative_baskets = (
        with_business_day(log)
        .select("retail_id", _epoch_minute(), F.lit(1).alias("baskets"))
        .unionByName(boundaries.select("retail_id", "minute"), allowMissingColumns=True)
        .groupBy("retail_id", "minute")
        .agg(total("baskets").alias("baskets"))
        .withColumn("so_far", F.sum("baskets").over(store_window.orderBy("minute")))
        .withColumn("baskets", F.sum("baskets").over(store_window))
    )
    count_at_risk_start, count_at_last_sale, count_at_cycle_end = (
        F.max(F.when(F.col("minute") == F.col(name), F.col("so_far")))
        for name in boundary_cols
    )
    return (
        boundaries.join(cumulative_baskets, ["retail_id", "minute"])
        .groupBy(*cycles.columns, "baskets")
        .agg(
            (count_at_cycle_end - count_at_risk_start).alias("at_risk"),
            (count_at_cycle_end - count_at_last_sale).alias("silent"),
        )
    )


def _epoch_minute() -> Column:
    return (
        F.unix_date(day_of("ts")).cast("bigint") * 1440 + minute_of_day("ts")
    ).alias("minute")
