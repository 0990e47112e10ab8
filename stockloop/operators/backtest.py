"""Backtest reorder points against each store item's historical demand."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.calendar import with_business_day, list_days
from stockloop.operators.transactions import get_demand_lines
from stockloop.schemas import ITEM_KEY

_RESULT_SCHEMA = """
    retail_id string, upc string, rop_percent int, sold_units bigint, lost_units bigint,
    orders_placed bigint, stock_days bigint
"""


def reorder_policy_backtest(
    stock: DataFrame, txns: DataFrame, rop_percents: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Simulate each item's sales, lost sales, orders and mean stock under each reorder point.

    ``rop_percents`` gives the reorder points as percentages of the item's reorder quantity, which
    is also its opening stock. Items are independent, so the daily simulation is vectorized over
    each Arrow batch.
    """
    days = [(day - date(1970, 1, 1)).days for day in list_days(txns, "ts")]
    demand = (
        get_demand_lines(with_business_day(txns))
        .groupBy(*ITEM_KEY, F.unix_date("business_day").alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*ITEM_KEY)
        .agg(F.collect_list(F.struct("day", "units")).alias("demand"))
    )
    items = stock.filter(F.col("reorder_quantity") > 0).select(
        *ITEM_KEY,
        "reorder_quantity",
        F.greatest("lead_time", F.lit(1)).alias("lead_time"),
    )

    def simulate_policies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reorder_qty = batch["reorder_quantity"].to_numpy()
            lead_time = batch["lead_time"].to_numpy().astype(np.int64)
            demand_entries = batch["demand"].flatten()
            demand_matrix = np.zeros((len(days), len(batch)), dtype=np.int64)
            demand_matrix[
                np.searchsorted(days, demand_entries.field("day").to_numpy()),
                batch["demand"].value_parent_indices().to_numpy(),
            ] = demand_entries.field("units").to_numpy()

            for rop_percent in rop_percents:
                on_hand = reorder_qty.copy()
                has_open_order = np.zeros(len(batch), dtype=bool)
                due_day, sold, orders_placed, stock_days = np.zeros(
                    (4, len(batch)), dtype=np.int64
                )
                for day, daily_demand in zip(days, demand_matrix):
                    is_delivered = has_open_order & (due_day <= day)
                    on_hand += reorder_qty * is_delivered
                    has_open_order &= ~is_delivered
                    fulfilled = np.minimum(on_hand, daily_demand)
                    on_hand -= fulfilled
                    needs_reorder = ~has_open_order & (
                        on_hand * 100 < reorder_qty * rop_percent
                    )
                    due_day = np.where(needs_reorder, day + lead_time, due_day)
                    has_open_order |= needs_reorder
                    sold += fulfilled
                    orders_placed += needs_reorder
                    stock_days += on_hand
                yield pa.record_batch(
                    {
                        "retail_id": batch["retail_id"],
                        "upc": batch["upc"],
                        "rop_percent": np.full(len(batch), rop_percent, dtype=np.int32),
                        "sold_units": sold,
                        "lost_units": demand_matrix.sum(axis=0) - sold,
                        "orders_placed": orders_placed,
                        "stock_days": stock_days,
                    }
                )

    return (
        items.join(demand, ITEM_KEY, "left")
        .mapInArrow(simulate_policies, _RESULT_SCHEMA)
        .withColumn("mean_stock", F.try_divide("stock_days", F.lit(len(days))))
        .drop("stock_days")
    )
